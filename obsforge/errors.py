"""Exception for job failures caused by bad data rather than code or infrastructure."""


class DataQualityError(ValueError):
    """Raised when input or output data violates a mandatory data quality rule."""
