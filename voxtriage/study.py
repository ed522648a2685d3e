"""Constants and defaults for the screening study."""

# Display labels for the two diagnoses in responses and reports.
CLASS_LABELS = {0: "Healthy", 1: "Affected"}

# The classifiers fitted during training. Requests may only specify one of these.
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)
DEFAULT_MODEL = LOGISTIC_REGRESSION

# Defaults for feature selection, splitting, training and model explanation.
CORRELATION_THRESHOLD = 0.7
K_FEATURES = 30
TEST_SIZE = 0.2
N_FOLDS = 5
SPLIT_SEED = 10
RESAMPLE_SEED = 0
MODEL_SEED = 42
N_TREES = 100
BACKGROUND_SIZE = 50

TRAINING = "training"
VALIDATION = "validation"


def _numbered_feature_names(
    prefixes: list[str], last: int, first: int = 1
) -> list[str]:
    return [
        f"{prefix}_{number}" for prefix in prefixes for number in range(first, last + 1)
    ]


_CEPSTRAL = [
    f"{statistic}_{signal}"
    for statistic in ("mean", "std")
    for signal in ("mfcc", "delta", "delta_delta")
]
_WAVELET = [
    f"wt_{band}_{measure}"
    for band in ("det", "app")
    for measure in "energy entropy entropy_log tkeo_mean tkeo_std std range".split()
]
_SUB_BAND = [
    f"tqwt_{measure}_dec"
    for measure in "energy entropy_shannon entropy_log tkeo_mean tkeo_std".split()
    + "median mean std min max skewness kurtosis".split()
]

# The 753 features of a full recording, in export order. Only ingestion depends on this list;
# every other job uses all columns of its input table except id and class.
STANDARD_FEATURES = (
    *"gender ppe dfa rpde num_pulses num_periods mean_period std_period".split(),
    *_numbered_feature_names(["jitter"], 5),
    *_numbered_feature_names(["shimmer"], 6),
    *_numbered_feature_names(["harmonicity"], 3),
    *"min_intensity max_intensity mean_intensity f1 f2 f3 f4 b1 b2 b3 b4".split(),
    *_numbered_feature_names(["gq"], 3),
    *_numbered_feature_names(["gne"], 6),
    *_numbered_feature_names(["vfer"], 7),
    *_numbered_feature_names(["imf"], 6),
    *_numbered_feature_names(_CEPSTRAL, 13, first=0),
    *_numbered_feature_names(_WAVELET, 13),
    *_numbered_feature_names(_SUB_BAND, 36),
)
