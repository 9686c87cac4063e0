"""Failure prediction: point-in-time features, training sets, encoders, classifiers, metrics and
the model lifecycle (runs, registry, scoring, drift)."""
