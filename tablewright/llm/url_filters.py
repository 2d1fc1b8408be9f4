"""URL filtering against allowlists and blocklists of any size, in pure Spark SQL.

Each URL is exploded into expressions made of a host suffix and a path prefix. These are equi-joined to the rules on
the first four bytes of their SHA-256 digests, and matches are confirmed against the full digest. Expressions are only
generated for label counts and path lengths that occur in the rules, which bounds the fan-out even for URLs with
thousands of labels or segments.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    translate,
    unhex,
)

from tablewright.errors import InputError
from tablewright.llm.batches import null_to_empty
from tablewright.operators.frames import with_optimizer_barrier
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# The DNS limit on host labels and a common browser limit on path length. They bound the expressions per URL.
MAX_RULE_LABELS, MAX_RULE_PATH_CHARS = 127, 8_192

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(host, path, verdict)`` tuples."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rules_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_hash_prefix(
    df: DataFrame, host: str, path: str, digest: str, prefix_bytes: int
) -> DataFrame:
    """Add the SHA-256 digest of each host and path, and its leading bytes as the integer join key ``prefix``."""
    hashed_df = with_optimizer_barrier(
        df.withColumn(digest, unhex(sha2(concat(host, path), 256))), digest
    )
    return hashed_df.withColumn(
        "prefix", conv(F.hex(substring(digest, 1, prefix_bytes)), 16, 10).cast("bigint")
    )


def _validate_rules(
    rules: DataFrame,
) -> tuple[DataFrame, list[int], list[int], list[int]]:
    """Validate, normalize and deduplicate the rules.

    Returns the rules, their host label counts, and their path lengths with and without a trailing slash.
    """
    with_host = rules.filter(col("host") != "")
    normalized = with_host.select(
        _lower_ascii(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    distinct_rules = materialize(normalized.distinct())
    label_count = "size(split(host, '[.]'))"
    is_valid = (
        f"verdict IN ('{ALLOW}', '{BLOCK}') AND NOT host RLIKE '[/?#]' AND left(path, 1) IN ('', '/') "
        f"AND {label_count} <= {MAX_RULE_LABELS} AND length(path) <= {MAX_RULE_PATH_CHARS}"
    )
    invalid_rule, *rule_lengths = distinct_rules.selectExpr(
        f"min(IF(({is_valid}) IS TRUE, NULL, left(concat(host, ' ', path), 200)))",
        f"collect_set(least({label_count}, {MAX_RULE_LABELS}))",
        f"collect_set(IF(endswith(path, '/'), least(length(path), {MAX_RULE_PATH_CHARS}), NULL))",
        f"collect_set(IF(endswith(path, '/'), NULL, least(length(path), {MAX_RULE_PATH_CHARS})))",
    ).first()
    if invalid_rule is not None:
        raise InputError(
            f"a rule needs a host name, a path that is empty or starts with /, and a verdict: {invalid_rule}"
        )
    return distinct_rules, *map(sorted, rule_lengths)


def _explode_url_expressions(
    urls: DataFrame,
    label_counts: list[int],
    dir_lengths: list[int],
    other_lengths: list[int],
) -> DataFrame:
    def int_array_sql(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"

    suffixes = f"array_distinct(transform({int_array_sql(label_counts)}, n -> substring_index(host, '.', -n)))"
    dir_ends = f"filter({int_array_sql(dir_lengths)}, n -> substring(path, n, 1) = '/')"
    other_ends = f"filter({int_array_sql(other_lengths)}, n -> n <= length(path))"
    prefixes = f"transform(array_union({dir_ends}, {other_ends}), n -> left(path, n))"
    return urls.withColumn("suffix", explode(expr(suffixes))).withColumn(
        "start", explode(expr(prefixes))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path runs
    from there to ``?`` or ``#``. Nothing is decoded, and the port is part of the host. Both are empty if the URL is
    null or lacks ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Duplicate rows are preserved, either input may be empty, and existing columns with the same names as the output
    columns are overwritten. If many URLs match, ``pages`` is shuffled with all its columns, so drop large ones first.

    Args:
        rules: ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains, by path prefix. The
            longest match wins, with ties going to the longer host and then to ``block``. Rules with a null or empty
            host are ignored, a null path is treated as empty, and any other malformed rule raises an ``InputError``.
        prefix_bytes: the number of digest bytes in the join key, from 1 to 7. Does not affect the result.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    host, path = (
        regexp_extract(null_to_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _lower_ascii(host), "path": path}).drop(
        "rule", "verdict"
    )

    valid_rules, *rule_lengths = _validate_rules(rules)
    precedence = "struct(length(concat(host, path)), length(host), verdict, concat(host, path) AS rule) AS decision"
    hashed_rules = _with_hash_prefix(
        valid_rules, "host", "path", "listed", prefix_bytes
    ).selectExpr("prefix", "listed", precedence)
    expressions = _explode_url_expressions(
        with_optimizer_barrier(parsed_df.select("host", "path"), "host"), *rule_lengths
    )
    candidates = lookup_join(
        _with_hash_prefix(expressions, "suffix", "start", "digest", prefix_bytes),
        hashed_rules,
        "prefix",
        "inner",
    )
    # Use startswith because Spark would make an equality predicate part of the join key.
    matches = candidates.filter(startswith("digest", "listed"))
    best_matches = matches.groupBy("host", "path").agg(
        F.max("decision").alias("decision")
    )
    verdicts = best_matches.select("host", "path", "decision.rule", "decision.verdict")
    return lookup_join(parsed_df, verdicts, ["host", "path"]).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )
