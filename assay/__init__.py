"""assay: data-quality rules, controls and portfolio metrics for an insurance book, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators:

* ``assay.operators.rules`` and ``assay.operators.suite``: declarative rules (completeness,
  validity, uniqueness, consistency, accuracy) evaluated into a results log and a scorecard.
* ``assay.operators.metrics``: portfolio metrics (annualised premium, loss ratio, lapse rate,
  persistency, claims summary, executive summary), also publishable as SQL views.
* ``assay.operators.controls``: preventive controls (capture gate, claim guard, premium
  reconciliation, validated book, release gate).
* ``assay.operators.generate``: seeded book generation and defect injection.
* ``assay.streaming``: the controls applied to arriving records with Structured Streaming.
* ``assay.plans``: the insurance preset and end-to-end jobs built from the pieces above.
"""

__version__ = "0.1.0"
