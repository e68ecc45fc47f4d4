"""The accident schema, feature domains and the display lookups.

Feature order matters: models see features in exactly this order, and
requests name them with the short keys in ``REQUEST_KEYS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine model features, in model order.
FEATURES = [
    "Hour_of_Day",
    "Speed_Limit_kmh",
    "Weather_Condition",
    "Road_Type",
    "Light_Condition",
    "Number_of_Vehicles",
    "Alcohol_Involved",
    "Seatbelt_Worn",
    "Road_Surface",
]
LABEL = "Accident_Severity"
KEY = "accident_id"

# JSON request keys, one per feature, in the same order as FEATURES.
REQUEST_KEYS = [
    "hour",
    "speed",
    "weather",
    "road_type",
    "light",
    "vehicles",
    "alcohol",
    "seatbelt",
    "road_surface",
]

# Allowed values per feature: ("range", lo, hi) inclusive, or ("set", values).
DOMAINS = {
    "Hour_of_Day": ("range", 0, 23),
    "Speed_Limit_kmh": ("set", (30, 50, 70, 100, 120)),
    "Weather_Condition": ("range", 0, 2),
    "Road_Type": ("range", 0, 3),
    "Light_Condition": ("range", 0, 2),
    "Number_of_Vehicles": ("range", 1, 5),
    "Alcohol_Involved": ("range", 0, 1),
    "Seatbelt_Worn": ("range", 0, 1),
    "Road_Surface": ("range", 0, 2),
}



def domain_values(feature: str) -> list[int]:
    """Every allowed value of a feature, ascending."""
    kind, *spec = DOMAINS[feature]
    return list(range(spec[0], spec[1] + 1)) if kind == "range" else list(spec[0])


# Sampling distributions of the synthetic generator: (values, probabilities).
SAMPLING = {
    "Hour_of_Day": (list(range(24)), None),
    "Speed_Limit_kmh": ([30, 50, 70, 100, 120], [0.35, 0.30, 0.20, 0.10, 0.05]),
    "Weather_Condition": ([0, 1, 2], [0.62, 0.28, 0.10]),
    "Road_Type": ([0, 1, 2, 3], [0.55, 0.25, 0.12, 0.08]),
    "Light_Condition": ([0, 1, 2], [0.58, 0.30, 0.12]),
    "Number_of_Vehicles": ([1, 2, 3, 4, 5], None),
    "Alcohol_Involved": ([0, 1], [0.82, 0.18]),
    "Seatbelt_Worn": ([0, 1], [0.25, 0.75]),
    "Road_Surface": ([0, 1, 2], [0.62, 0.30, 0.08]),
}
NOISE_SD = 0.45
SEVERITY_CUTS = (3.0, 5.5)

# Severity classes: names, response colours, official STATS19 codes (3 - class)
# and the safety advice shown with a prediction.
SEVERITY_NAMES = {0: "Slight", 1: "Serious", 2: "Fatal"}
SEVERITY_COLORS = {0: "#16a34a", 1: "#d97706", 2: "#dc2626"}
STATS19_CODES = {0: 3, 1: 2, 2: 1}
SEVERITY_ADVICE = {
    0: "Injuries would probably be light. Drive as the road and traffic require.",
    1: "Serious injuries are likely in a crash. Slow down and leave more room ahead.",
    2: "A crash here could kill. Put the journey off, or go by another road at low speed.",
}

MODEL_KEYS = ["rf", "svm", "nn"]
# Short model names used in metrics and charts.
MODEL_NAMES = {"rf": "Random Forest", "svm": "SVM (RBF)", "nn": "Neural Network"}
# Hold-out accuracies known for 2,400 synthetic training rows on one machine.
PUBLISHED_ACCURACY = {"rf": 0.8367, "svm": 0.8417, "nn": 0.8600}
# Model descriptions returned with every scoring response.
ALGO_INFO = {
    "rf": {
        "name": "Random Forest",
        "type": "Random forest of 200 trees (Spark ML)",
        "key": "Depth up to 12, classes weighted to equal size",
        "note": "Reads the feature codes as they are",
    },
    "svm": {
        "name": "SVM (RBF Kernel)",
        "type": "Support vector machine on a sampled RBF kernel map",
        "key": "One linear machine per pair of classes, C = 10, probabilities by fitted sigmoids",
        "note": "Features are scaled with the training mean and deviation first",
    },
    "nn": {
        "name": "Neural Network (MLP)",
        "type": "Network with hidden layers of 128, 64 and 32 units",
        "key": "Adam on every partition, states averaged after each epoch, stops early",
        "note": "Features are scaled with the training mean and deviation first",
    },
}

# Names of the nine risk-score terms, in summation order.
RISK_TERMS = ["speed", "weather", "light", "alcohol", "seatbelt", "surface", "vehicles", "road", "hour"]

ACCIDENT_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.LongType()),
        T.StructField("force_code", T.StringType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in FEATURES]
    + [
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("narrative", T.StringType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Features of a casualty record, in model order; the label is its outcome, 0-3.
CASUALTY_FEATURES = [
    "age_years",
    "casualty_role",
    "impact_speed_kmh",
    "restraint_used",
    "airbag_deployed",
    "minutes_to_care",
    "vehicle_age_years",
]
CASUALTY_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("casualty_id", T.LongType()),
        T.StructField("accident_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("age_years", T.IntegerType()),
        T.StructField("casualty_role", T.IntegerType()),
        T.StructField("impact_speed_kmh", T.DoubleType()),
        T.StructField("restraint_used", T.IntegerType()),
        T.StructField("airbag_deployed", T.IntegerType()),
        T.StructField("minutes_to_care", T.DoubleType()),
        T.StructField("vehicle_age_years", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("accident_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("probabilities", T.ArrayType(T.DoubleType())),
        T.StructField("eval_set", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

ALGO_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
PROBABILITIES_TYPE = T.StructType(
    [
        T.StructField("Slight", T.DoubleType()),
        T.StructField("Serious", T.DoubleType()),
        T.StructField("Fatal", T.DoubleType()),
    ]
)
