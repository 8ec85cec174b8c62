"""Link language-model spec sheets to model-hub repositories and analyse the results with Spark."""

from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.session import build_session

__all__ = ["DEFAULT_RULES", "MatchRules", "build_session"]
