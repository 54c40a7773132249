"""Per-lake options for handling dirty input."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Overrides for default layer behavior. All jobs writing to a lake should use the same rules.

    ``any_record``: keep an arbitrary record per product in each load, instead of the latest.
    ``drop_keyless``: drop records with a null pid, instead of keeping one per load.
    ``strict_numbers``: parse prices and ratings as the first well-formed number in the text.
    ``merge_details``: merge all detail objects into the attribute map, not just the first.
    """

    any_record: bool = False
    drop_keyless: bool = False
    strict_numbers: bool = False
    merge_details: bool = False


DEFAULT_RULES = Rules()
