"""Default column names and training settings of the car price classifier."""

from __future__ import annotations

# Label column and the ordered feature list the model reads.
LABEL = "buying"
FEATURES = ["maintenance", "doors", "lug_boot_size", "safety", "car_class"]
# The seven value columns of a training row, in CSV field order.
CSV_COLUMNS = ["buying", "maintenance", "doors", "person", "lug_boot_size", "safety", "car_class"]
# Columns a training row must have filled: the label first, then the features.
REQUIRED_TRAINING = [LABEL] + FEATURES

# Tuning grid: elastic-net mixing values and regularisation strengths.
ELASTIC_NET_PARAMS = [0.5, 1.0]
REG_PARAMS = [0.0002, 0.0004, 0.0005, 0.0007, 0.0009, 0.001]
METRIC = "weightedRecall"
NUM_FOLDS = 3

# Keyed split: h = ((key % 1000003) * 2654435761 % 4294967296) % 1000003;
# training when h % 100 < 70; fold = (h div 100) % NUM_FOLDS.
SPLIT_MODULUS = 1000003
SPLIT_MULTIPLIER = 2654435761
SPLIT_WORD = 4294967296
TRAIN_PERCENT = 70

# Outcomes of request scoring.
STATUS_MISSING = "rejected_missing"
STATUS_UNSEEN = "rejected_unseen"
STATUS_SCORED = "scored"

# The header line some landed CSV files start with.
CSV_HEADER = "buying,maintenance,doors,person,lug_boot_size,safety,car_class"

# The four clean buying categories.
CLEAN_CATEGORIES = ["low", "med", "high", "vhigh"]
