"""Names and roles of the exam table's columns."""

from __future__ import annotations

# The 14 measure columns of an exam row, in table order (the last one is the label).
RAW_MEASURES = [
    "age", "sex", "cp", "trtbps", "chol", "fbs", "restecg",
    "thalachh", "exng", "oldpeak", "slp", "caa", "thall", "output",
]

# Descriptive names given to the same 14 columns by position.
DESCRIPTIVE_NAMES = [
    "Age", "Sex", "ChestPainType", "RestingBloodPressure", "Cholesterol", "FastingBloodSugar", "RestingECG",
    "MaxHeartRate", "ExerciseInducedAngina", "STDepression", "STSlope", "NumMajorVessels", "Thalassemia",
    "HighRisk",
]

RAW_FEATURES = RAW_MEASURES[:-1]
FEATURES = DESCRIPTIVE_NAMES[:-1]
RAW_LABEL = "output"
LABEL = "HighRisk"

# Continuous measures (profiled with histograms, densities and box plots).
NUMERIC = ["age", "trtbps", "chol", "thalachh", "oldpeak"]
# Coded measures, label included (profiled by value counts).
CATEGORICAL = ["sex", "cp", "fbs", "restecg", "exng", "slp", "caa", "thall", "output"]

EXAM_KEY = "exam_id"
VERSION_COL = "loaded_at"

MODEL_FAMILIES = ("logistic_regression", "boosted_trees", "linear_svm")
