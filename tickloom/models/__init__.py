"""Classifier training, tuning, stacking, explanation and persistence.

Pooled models are trained on all rows from histograms that Spark aggregates over blocks of binned rows (``ensembles``),
then saved and applied as Spark ML models (``pooled``). Per-ticker models, whose row counts are bounded by the calendar,
are trained in parallel within tasks (``growing``). Both use the same split criterion (``histograms``).
"""
