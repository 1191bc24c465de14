"""Column expressions for probabilities and log loss."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, least, lit, log, when

# Clip probabilities away from 0 and 1 so a confident misprediction cannot make the loss infinite.
PROBABILITY_CLIP = 1e-15


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def cross_entropy(label: Column, probability: Column) -> Column:
    """Return the log loss: the negative natural log of the true class's predicted probability."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
    )
    true_class_prob = when(label == 1, clipped).when(label == 0, 1 - clipped)
    return when(probability.isNotNull(), -log(true_class_prob))
