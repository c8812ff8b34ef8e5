SELECT * FROM policy_capture QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY captured_at) = 1
