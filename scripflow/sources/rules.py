"""Rules that map source fact keys to canonical names."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.functions.expressions import nested_literal
from scripflow.sources.schemas import SCHEMAS

# Rules are manually maintained configuration and are broadcast to every task, so cap their count.
MAX_RULES = 20_000


class Rule(NamedTuple):
    """A candidate fact key for a canonical name. A lower `rule_id` has higher priority."""

    rule_id: int
    rule_set: str
    rule_name: str
    fact_key: str
    multiplier: float = 1.0


class RuleBook:
    """Lookup for the 'metric', 'screen', 'alias', 'coverage', 'audit' and 'catalog' rule sets."""

    def __init__(self, rules: Iterable[Rule]):
        self._rules = sorted(rules)

    @classmethod
    def from_table(cls, key_rules_df: DataFrame) -> RuleBook:
        """Load a key_rules table, raising `InputError` if it has more than `MAX_RULES` rows."""
        rows = key_rules_df.select(*Rule._fields).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise InputError(f"key_rules holds more than {MAX_RULES} rules.")
        return cls(Rule(*row) for row in rows)

    def rules(self, rule_set: str) -> list[Rule]:
        """Return the rules in `rule_set` in priority order."""
        return [rule for rule in self._rules if rule.rule_set == rule_set]

    def keys(self, rule_set: str) -> list[str]:
        """Return the distinct fact keys in `rule_set`."""
        return list(dict.fromkeys(rule.fact_key for rule in self.rules(rule_set)))

    def keys_by_name(self, rule_set: str) -> dict[str, list[str]]:
        """Map each rule name in `rule_set` to its distinct fact keys, in priority order."""
        grouped_keys: dict[str, dict[str, None]] = {}
        for rule in self.rules(rule_set):
            grouped_keys.setdefault(rule.rule_name, {})[rule.fact_key] = None
        return {name: list(keys) for name, keys in grouped_keys.items()}

    def match(
        self, facts_df: DataFrame, rule_set: str, ignore_case: bool = False
    ) -> DataFrame:
        """Join facts to `rule_set` on fact key, returning one row per fact and matching `rule`."""
        normalize = str.lower if ignore_case else str
        records = [
            {"key": normalize(r.fact_key), "rule": r._asdict()}
            for r in self.rules(rule_set)
        ]
        rules_array = nested_literal(
            records, f"array<struct<key string, rule struct<{SCHEMAS['key_rules']}>>>"
        )
        rules_df = F.broadcast(facts_df.sparkSession.tvf.inline(rules_array))
        return (
            facts_df.withColumn(
                "key", F.lower("fact_key") if ignore_case else F.col("fact_key")
            )
            .join(rules_df, "key")
            .drop("key")
        )
