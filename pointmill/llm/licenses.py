"""Detect licence statements with ordered signature rules, using only built-in Spark functions.

The scan is a single per-row expression, so it needs no shuffle. Its cost is roughly linear in the
text length, and pattern matching is skipped for texts that contain no keyword.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.llm.frames import with_struct_fields
from pointmill.llm.license_rules import RULES, Rule

# All non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TABLE_SCHEMA = (
    "array<struct<label string, evidence string, priority int, pinned boolean, place int, "
    "keywords array<string>, regex string>>"
)


def scan_licenses(
    docs: DataFrame, *, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `n_words` and `licenses`, the statements found in the full text, ordered by position.

    Each has a `label`, an `evidence` type, a `confidence`, zero-based `first_word` and `last_word`
    indices, and its rule's `pinned` flag. A match is suppressed if it is contained in another or
    overlaps one of higher priority. Ties on the same span are broken by priority, then by rule
    order. Matches of pinned rules are always kept.

    A null or empty text has no words and no licences. Every input row is returned once, including
    duplicates, and existing `n_words` and `licenses` columns are replaced.
    """
    lowered = F.translate(F.coalesce(text_col, F.lit("")), _CAPITALS, _CAPITALS.lower())

    def scan(words: Column) -> Column:
        licenses = _let(_find_rule_matches(words, rules), _resolve)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    return with_struct_fields(
        docs, _let(F.array_remove(F.split(lowered, SEPARATORS), ""), scan)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, even for those inside a loop."""
    return F.transform(F.array(value), body)[0]


def _build_rule_table(rules: Sequence[Rule]) -> Column:
    """Build a constant array of the rules, with patterns for text in the form ` word#0 word#1`."""
    index_pattern = "#[0-9]+"
    entries = [
        {
            "label": rule.label,
            "evidence": rule.evidence.name.lower(),
            "priority": rule.evidence.value,
            "pinned": rule.pinned,
            "place": rule_index,
            "keywords": rule.keywords.split(),
            "regex": f" (?:{rule.regex.replace(' ', f'(?:{index_pattern} )')}){index_pattern}",
        }
        for rule_index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), _RULE_TABLE_SCHEMA)


def _find_rule_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules whose keywords occur in `words`.

    Matches are sorted by start position, then by descending length and priority.
    """
    keywords = F.array_distinct(
        F.split(F.lit(" ".join(rule.keywords for rule in rules)), " ")
    )
    # Tag each word with its index so that positions can be parsed from the matched text.
    indexed_text = F.array_join(
        F.transform(words, lambda word, i: F.concat(F.lit(" "), word, F.lit("#"), i)),
        "",
    )

    def parse_match(rule: Column, match: Column) -> Column:
        first = F.regexp_extract(match, "#([0-9]+)", 1).cast("long")
        last = F.substring_index(match, "#", -1).cast("long")
        sort_key = F.array(first, -last, -rule["priority"], rule["place"])
        return F.struct(
            sort_key.alias("order"),
            first.alias("first_word"),
            last.alias("last_word"),
            *(rule[name].alias(name) for name in ("label", "evidence", "pinned")),
            (rule["priority"] / 100).alias("confidence"),
        )

    def apply_rule(text: Column, rule: Column) -> Column:
        raw_matches = F.regexp_extract_all(text, rule["regex"], 0)
        return F.transform(raw_matches, lambda match: parse_match(rule, match))

    def apply_candidate_rules(keyword_hits: Column) -> Column:
        candidates = F.filter(
            _build_rule_table(rules),
            lambda rule: F.arrays_overlap(rule.keywords, keyword_hits),
        )
        by_rule = _let(
            indexed_text,
            lambda text: F.transform(candidates, lambda rule: apply_rule(text, rule)),
        )
        return F.when(
            F.size(keyword_hits) > 0, F.sort_array(F.flatten(by_rule))
        ).otherwise(F.array())

    return _let(F.array_intersect(words, keywords), apply_candidate_rules)


def _resolve(matches: Column) -> Column:
    # Given the sort order, a match is nested if and only if an earlier one ends at or after its end.
    outermost = _let(
        _running_max(matches["last_word"]),
        lambda max_ends: F.filter(
            matches,
            lambda match, i: (i == 0) | (F.get(max_ends, i - 1) < match["last_word"]),
        ),
    )
    unpinned_matches = F.filter(
        _let(outermost, _drop_suppressed_matches),
        lambda match: match["label"].isNotNull() & ~match["pinned"],
    )
    reported = F.concat(
        unpinned_matches, F.filter(matches, lambda match: match["pinned"])
    )
    return F.transform(F.sort_array(reported), lambda match: match.dropFields("order"))


def _running_max(values: Column) -> Column:
    """Compute the cumulative maximum with a prefix scan that doubles its stride at each step."""

    def scan_step(maxima: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            maxima, lambda value, i: F.greatest(value, F.get(maxima, i - stride))
        )

    steps = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(steps, values, scan_step)


def _drop_suppressed_matches(outermost: Column) -> Column:
    # These matches have distinct starts and distinct ends, so a match of n words can only overlap
    # its n neighbours on either side.
    def should_keep(match: Column, i: Column) -> Column:
        length = (match["last_word"] - match["first_word"] + 1).cast("int")
        neighbours = F.slice(
            outermost, F.greatest(i - length, F.lit(0)) + 1, 2 * length + 1
        )
        return ~F.exists(
            neighbours,
            lambda other: (other["confidence"] > match["confidence"])
            & (other["first_word"] <= match["last_word"])
            & (other["last_word"] >= match["first_word"]),
        )

    return F.filter(outermost, should_keep)
