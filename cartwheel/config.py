"""Domain constants and default parameters.

Everything that a data team would want to change between runs (cutoffs,
window lengths, the target category, decay constants, list sizes) lives here
as a default; every operator also takes it as an argument.
"""

from __future__ import annotations

import datetime as dt

# Action type codes of the clickstream and the short names used in column names.
ACTION_TYPES: dict[int, str] = {
    1: "browse",
    2: "cart",
    3: "remove",
    4: "buy",
    5: "follow",
    6: "click",
}
BROWSE, CART, REMOVE, BUY, FOLLOW, CLICK = 1, 2, 3, 4, 5, 6

# Product categories that occur in the log, and the category we predict purchases in.
CATEGORIES: tuple[int, ...] = (4, 5, 6, 7, 8, 9, 10, 11)
TARGET_CATEGORY = 8

# Page modules whose clicks are broken out by the click-module features.
TRACKED_MODULES: tuple[int, ...] = (14, 21, 28, 110, 210)

# The log starts here; "history" ranges run from this day to the cutoff.
HISTORY_START = dt.datetime(2016, 2, 1)
# Training cutoff and scoring cutoff.
TRAIN_CUTOFF = dt.datetime(2016, 4, 11)
SCORING_CUTOFF = dt.datetime(2016, 4, 16)
# Length of the feature window F that ends at the cutoff, and of the label window after it.
FEATURE_DAYS = 32
LABEL_DAYS = 5
# Look-back lengths that the pair and user models use for their "last n days" features.
LOOKBACK_DAYS: tuple[int, ...] = (1, 2, 3, 7, 14, 28)
# Look-back lengths of the type flags.
FLAG_DAYS: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 15, 30)
# Candidate windows: pairs touched in the last 10 days, users in the last 30 days.
PAIR_CANDIDATE_DAYS = 10
USER_CANDIDATE_DAYS = 30

# Per-type constants (a, b) of the event decay score a * (age + 1) ** -b.
EVENT_DECAY: dict[int, tuple[float, float]] = {
    1: (0.01938, 0.73563),
    2: (0.054465, 0.9035),
    3: (0.012186, 0.6953),
    4: (0.01357, 0.467889),
    5: (0.05234, 0.80797),
    6: (0.019337, 0.7341655),
}
# Exponent of the bucket decay weight (bucket + 1) ** exponent.
BUCKET_DECAY_EXPONENT = -0.67
# Number of newest buckets used by the lagged bucket counts and the bucket decay.
NEWEST_BUCKETS = 6

# Shopper age labels, youngest to oldest, as delivered.
AGE_LABELS: tuple[str, ...] = ("15岁以下", "16-25岁", "26-35岁", "36-45岁", "46-55岁", "56岁以上")
# Text that marks an unknown age.
AGE_UNKNOWN = "-1"
# Reference date for registration tenure.
TENURE_AS_OF = dt.date(2016, 4, 16)
# Upper edges (inclusive) of tenure bands 1..5, in 30-day months; longer tenures are band 6.
TENURE_BAND_EDGES: tuple[int, ...] = (3, 6, 12, 24, 48)

# Smoothing term of the profile ratios.
EPSILON = 0.001

# Blend weights of the three user models, and list sizes of the merge step.
BLEND_WEIGHTS: tuple[float, float, float] = (0.3, 0.3, 0.4)
TOP_USERS = 700
TOP_PAIR_USERS = 325

# Boosted-tree settings.
PAIR_MODEL_PARAMS = dict(maxIter=150, maxDepth=3, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                         stepSize=0.05, minInstancesPerNode=5)
USER_MODEL_PARAMS = dict(maxIter=120, maxDepth=3, subsamplingRate=1.0, featureSubsetStrategy="0.8",
                         stepSize=0.05, minInstancesPerNode=5)
HOLDOUT_FRACTION = 0.2
DEFAULT_SEED = 2017

# Late arrival threshold used by the log checks and the streaming click counts.
LATE_AFTER_HOURS = 24
