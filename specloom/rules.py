"""Matching rules that determine which repositories a model row can be linked to."""

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class MatchRules:
    """Search and eligibility rules. Provider names and keywords must be lowercase."""

    # Providers that don't publish model weights. Their rows are excluded from search and linking.
    closed_providers: tuple[str, ...] = ("openai", "google", "anthropic", "aws")

    # Maps a keyword in the provider name to that provider's hub namespaces. The first match takes precedence.
    namespaces: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("meta", ("meta-llama/",)),
        ("deepseek", ("deepseek-ai/",)),
        ("mistral", ("mistralai/",)),
        ("cohere", ("CohereLabs/", "CohereForAI/", "Cohere/")),
    )

    # A lowercased model name that fully matches this regex is used as the whole query and must appear in the linked id.
    family_pattern: str = "llama-[0-9]+"

    # Page size for search results.
    hit_limit: int = 50

    def __post_init__(self) -> None:
        if self.hit_limit < 1:
            raise ValueError(f"hit_limit must be positive, not {self.hit_limit}")

    @classmethod
    def from_json(cls, text: str) -> "MatchRules":
        """Parse rules from a JSON object. All fields are optional, and ``namespaces`` maps keywords to prefixes."""
        fields = json.loads(text)
        if "closed_providers" in fields:
            fields["closed_providers"] = tuple(fields["closed_providers"])
        if "namespaces" in fields:
            fields["namespaces"] = tuple(
                (keyword, tuple(prefixes))
                for keyword, prefixes in fields["namespaces"].items()
            )
        return cls(**fields)


DEFAULT_RULES = MatchRules()
