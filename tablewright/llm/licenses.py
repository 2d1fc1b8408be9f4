"""License detection by sentence matching (based on German, Manabe and Inoue, 2010), in pure Spark SQL.

Each text is split into sentences, each normalized sentence is mapped to the IDs of the known license sentences it
contains, and ordered rules rewrite sequences of IDs into licenses. Every step is row-local, so no shuffle is
needed.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tablewright.functions.text import string_literal
from tablewright.llm.batches import null_to_empty, unique_column_name
from tablewright.llm.license_rules import (
    CATEGORIES,
    STANDARD_LICENSES,
    LicenseCatalog,
    LicenseRule,
)
from tablewright.operators.frames import with_optimizer_barrier

UNKNOWN = "unknown"
NO_LICENSE = "none"

# A sentence ends at a line with no words, or at terminal punctuation that is not part of an abbreviation or initial.
_SENTENCE_END = r"[.!?](?<!\b(?:[a-z]|inc|ltd|corp|co|ver)\.)\s|\n[ \t\r/*#;-]*+\n"
_LICENSE_MENTION_PATTERN = r"\b(?:licens(?:e|ed|es|ing)|copyright(?:ed)?)\b"
_UNMATCHED_SENTENCE_ID = "-"


def _contains_keyword_sql(text_col: str, catalog: LicenseCatalog) -> str:
    return " OR ".join(
        f"contains({text_col}, {string_literal(keyword)})"
        for keyword in catalog.keywords
    )


def _normalized_sentences_sql(lowercase_col: str, catalog: LicenseCatalog) -> str:
    """Build SQL that splits a text into normalized sentences, with null for sentences that contain no keyword."""
    sentences_sql = rf"filter(split({lowercase_col}, {string_literal(_SENTENCE_END)}), s -> s RLIKE '\\p{{L}}')"
    respelled_sql = (
        "replace(replace(s, 'licence', 'license'), '\N{COPYRIGHT SIGN}', ' copyright ')"
    )
    normalized_sql = f"IF({_contains_keyword_sql('s', catalog)}, trim(regexp_replace({respelled_sql}, '[^a-z0-9]+', ' ')), NULL)"
    return f"IF({_contains_keyword_sql(lowercase_col, catalog)}, transform({sentences_sql}, s -> {normalized_sql}), array())"


def _identifiers(sentences_col: str, catalog: LicenseCatalog) -> str:
    """Build SQL for the matched sentence IDs in text order, with a dash for each sentence unrelated to licensing."""
    positions_sql = ", ".join(
        f"struct(regexp_instr(s, {string_literal(pattern)}) AS place, {string_literal(name)} AS name)"
        for name, pattern in (
            (name, rf"\b(?:{regex})\b") for name, regex in catalog.sentences.items()
        )
    )
    matched_ids_sql = (
        f"sort_array(filter(array({positions_sql}), found -> found.place > 0)).name"
    )
    fallback_sql = f"IF(s RLIKE {string_literal(_LICENSE_MENTION_PATTERN)}, '{UNKNOWN}', '{_UNMATCHED_SENTENCE_ID}')"
    ids_sql = f"transform(array({matched_ids_sql}), names -> IF(size(names) > 0, names, array({fallback_sql})))[0]"
    return f"flatten(transform({sentences_col}, s -> IF(s IS NULL, array('{_UNMATCHED_SENTENCE_ID}'), {ids_sql})))"


def _sequence_pattern(rule: LicenseRule, catalog: LicenseCatalog) -> str:
    """Validate a rule and convert it to a regular expression over sentence IDs wrapped in angle brackets."""
    terms = [
        (term.removesuffix("?"), term.endswith("?")) for term in rule.sentences.split()
    ]
    if rule.category not in CATEGORIES or all(optional for _, optional in terms):
        raise ValueError(
            f"the rule for {rule.license} needs a known category and a sentence that must be present"
        )
    if missing := [name for name, _ in terms if name not in catalog.sentences]:
        raise ValueError(
            f"the rule for {rule.license} names unknown sentences: {', '.join(missing)}"
        )
    return "".join(
        f"(?:<{re.escape(name)}>){'?' * optional}" for name, optional in terms
    )


def _matched_rules_sql(ids_col: str, catalog: LicenseCatalog) -> str:
    """Build SQL for the indices of matching rules, in text order. Each rule replaces its matches with its index."""
    rules_sql = ", ".join(
        f"struct({string_literal(_sequence_pattern(rule, catalog))} AS pattern, '[{index}]' AS mark)"
        for index, rule in enumerate(catalog.rules)
    )
    sequence_sql = f"concat('<', array_join({ids_col}, '><'), '>')"
    rewritten_sql = f"aggregate(array({rules_sql}), {sequence_sql}, (rest, r) -> regexp_replace(rest, r.pattern, r.mark))"
    indices_sql = (
        rf"CAST(regexp_extract_all({rewritten_sql}, '\\[(\\d+)]') AS array<int>)"
    )
    return f"IF(exists({ids_col}, name -> name <> '{_UNMATCHED_SENTENCE_ID}'), {indices_sql}, array())"


def _array_literal_sql(values: list[str]) -> str:
    return f"array({', '.join(map(string_literal, values))})"


def scan_licenses(
    documents: DataFrame,
    catalog: LicenseCatalog = STANDARD_LICENSES,
    text_column: str = "text",
) -> DataFrame:
    """Detect the licenses declared anywhere in each document's text.

    Adds these columns, replacing any with the same names:

    * ``licenses``: the distinct licenses, in order of appearance.
    * ``license_category``: the most restrictive of their categories. If no license matches, it is ``unknown`` when a
      sentence mentions licensing or copyright, which needs manual review, and ``none`` otherwise.
    * ``license_sentences``: the detected sentence IDs, in order of appearance, as supporting evidence.

    Null and empty texts get empty arrays and the category ``none``. Duplicate rows are preserved, and empty input
    produces empty output.
    """
    lowercase_col, sentences_col, ids_col, matched_col = (
        unique_column_name(documents, prefix)
        for prefix in ("_lowered", "_sentences", "_identifiers", "_matched")
    )
    temp_columns = {
        lowercase_col: lower(null_to_empty(text_column)),
        sentences_col: F.expr(_normalized_sentences_sql(lowercase_col, catalog)),
        ids_col: F.expr(_identifiers(sentences_col, catalog)),
        matched_col: F.expr(_matched_rules_sql(ids_col, catalog)),
    }
    for name, expr in temp_columns.items():
        documents = with_optimizer_barrier(documents.withColumn(name, expr), name)

    names_sql = _array_literal_sql([rule.license for rule in catalog.rules])
    ranks_sql = f"array({', '.join(str(CATEGORIES.index(rule.category)) for rule in catalog.rules)})"
    strictest_sql = f"get({_array_literal_sql(list(CATEGORIES))}, array_max(transform({matched_col}, rule -> {ranks_sql}[rule])))"
    evidence_sql = f"array_remove({ids_col}, '{_UNMATCHED_SENTENCE_ID}')"
    output_columns = {
        "licenses": f"array_distinct(transform({matched_col}, rule -> {names_sql}[rule]))",
        "license_category": f"coalesce({strictest_sql}, IF(size({evidence_sql}) > 0, '{UNKNOWN}', '{NO_LICENSE}'))",
        "license_sentences": evidence_sql,
    }
    return documents.withColumns(
        {name: F.expr(sql) for name, sql in output_columns.items()}
    ).drop(*temp_columns)
