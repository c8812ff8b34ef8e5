"""DataFrame operators: rules, the rule suite, metrics, controls, profiling and generation."""
