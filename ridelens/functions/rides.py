"""Column expressions that define completed, reviewed and highly rated rides."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from ridelens.settings import HIGH_RATING_THRESHOLD

# Class labels, also used as indices into class probability arrays.
LOW, HIGH = 0, 1


def is_completed(cancelled_col: str = "cancelled") -> Column:
    """Check that a ride was not cancelled. The flag may be a boolean or 0/1, and nulls propagate."""
    return ~col(cancelled_col).cast("boolean")


def is_reviewed(review_col: str = "review") -> Column:
    """Check whether a ride has a review. An empty string counts as a review."""
    return col(review_col).isNotNull()


def is_high_rating(rating_col: str = "star_rating") -> Column:
    """Check whether the rating exceeds ``HIGH_RATING_THRESHOLD``, returning null for unrated rides."""
    return col(rating_col) > HIGH_RATING_THRESHOLD


def rating_class(rating_col: str = "star_rating") -> Column:
    """Return ``HIGH`` for a high rating and ``LOW`` otherwise, including for unrated rides."""
    return when(is_high_rating(rating_col), HIGH).otherwise(LOW)


def completed_rating(rating_col: str = "star_rating") -> Column:
    """Return the rating for completed rides and null otherwise."""
    return when(is_completed(), col(rating_col))
