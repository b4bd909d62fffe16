"""Expressions for the three trading classes and for three-class probabilities."""

from piptide.functions.numbers import is_finite
from piptide.functions.sql import all_of, array, literal

# Ordered by class index. The corresponding label or trading position is the index minus one.
CLASS_NAMES = ("SELL", "HOLD", "BUY")
PROBABILITY_COLUMNS = ("p_sell", "p_hold", "p_buy")

LABEL_THRESHOLD = 0.002
MIN_PROBABILITY = 1e-15

# Argmax over the probability columns. Ties go to the lowest class index.
PREDICTED_CLASS_EXPR = "CASE WHEN p_sell >= p_hold AND p_sell >= p_buy THEN 0 WHEN p_hold >= p_buy THEN 1 ELSE 2 END"


def direction_label(forward_return: str, threshold: float = LABEL_THRESHOLD) -> str:
    """Label a return as 1 above `threshold`, -1 below `-threshold`, and 0 otherwise, including when it is null."""
    upper = literal(float(threshold))
    lower = literal(-float(threshold))
    return f"CASE WHEN {forward_return} > {upper} THEN 1 WHEN {forward_return} < {lower} THEN -1 ELSE 0 END"


def class_name(index: str) -> str:
    return f"{literal(CLASS_NAMES)}[{index}]"


def class_probability(index: str) -> str:
    return f"{array(PROBABILITY_COLUMNS)}[{index}]"


def log_loss(probability: str) -> str:
    """Compute the log loss from the predicted probability of the true class."""
    return f"(0D - ln(greatest({probability}, {literal(MIN_PROBABILITY)})))"


def softmax(*logits: str) -> list[str]:
    """Convert logits to probabilities, subtracting the maximum logit to avoid overflow."""
    exp_terms = [f"exp({logit} - greatest({', '.join(logits)}))" for logit in logits]
    return [f"({term} / ({' + '.join(exp_terms)}))" for term in exp_terms]


def _unpack_logits(logits: str) -> list[str]:
    return [f"get({logits}, {index})" for index in range(3)]


def _if_valid_logits(logits: str, value: str) -> str:
    return f"if(size({logits}) = 3 AND {all_of(map(is_finite, _unpack_logits(logits)))}, {value}, NULL)"


def sentiment_probabilities(logits: str) -> list[str]:
    """Return the positive, negative and neutral probabilities; null unless there are exactly three finite logits."""
    return [
        _if_valid_logits(logits, probability)
        for probability in softmax(*_unpack_logits(logits))
    ]


def polarity_score(logits: str) -> str:
    """Compute the sentiment score as positive minus negative probability; null if the logits array is invalid."""
    positive, negative, _ = softmax(*_unpack_logits(logits))
    return _if_valid_logits(logits, f"{positive} - {negative}")
