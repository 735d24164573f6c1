"""Rating ladders and tournament analytics on Apache Spark."""

from rungboard.config import Eligibility, RatingRule
from rungboard.session import build_session
from rungboard.sources.tables import Tables

__all__ = ["Eligibility", "RatingRule", "Tables", "build_session"]
