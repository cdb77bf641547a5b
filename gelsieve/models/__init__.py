"""Preprocessing, MLlib learners, model selection and scoring."""
