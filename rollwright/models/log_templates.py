"""Mine log templates from console lines, without a list of known messages.

Words containing a digit or a slash are masked first, which reduces most lines to a few *shapes* (masked lines). A word
is also treated as variable if enough shapes differ in that word alone. Shapes are grouped by a hash of all their
other words, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

WILDCARD = "<*>"
REPEAT_MARKER = "<...>"
MIN_VARIANTS = 3
RARE_SHARE = 0.005
NEW_DAYS = 7

_COLOUR_CODE = r"\x1b\[[0-9;]*+[A-Za-z]|\x1b\(B"
_VARIABLE_WORD = r"(?<![^ ])[^ 0-9/]*+[0-9/][^ ]*+"
_SHAPE_EXPR = f"regexp_replace(text, r'{_VARIABLE_WORD}', '{WILDCARD}')"
_REPEATED_PHRASE = r"((?: [^ ]++){1,4}?)\1++(?![^ ])"


def normalize_lines(run_lines: DataFrame) -> DataFrame:
    """Return non-blank lines as ``text`` with a ``shape_id``, stripping colour codes and collapsing whitespace."""
    cleaned_expr = (
        rf"regexp_replace(regexp_replace(line, r'{_COLOUR_CODE}', ''), r'\s++', ' ')"
    )
    text_expr = rf"trim(if(contains(line, '  ') OR line RLIKE r'[\x00-\x1f]', {cleaned_expr}, line))"
    texts = compute_once(run_lines, text=text_expr).where("text != ''")
    return texts.selectExpr(
        "run_id", "line_no", "logged_at", "text", f"xxhash64({_SHAPE_EXPR}) AS shape_id"
    )


def learn_templates(
    normalized_lines: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Return each distinct ``shape`` with its ``template``, ``template_id`` and ``slots`` mask of variable words."""
    examples = normalized_lines.groupBy("shape_id").agg(
        *exprs("any_value(text) AS text")
    )
    shapes = materialize(
        examples.selectExpr(
            "shape_id", f"{_SHAPE_EXPR} AS shape", "split(shape, ' ') AS words"
        )
    )
    shape_hash_expr = "aggregate(transform(words, (word, i) -> xxhash64(i, word)), 0L, (so_far, part) -> so_far ^ part)"
    words = (
        compute_once(shapes, whole=shape_hash_expr)
        .selectExpr("shape_id", "whole", "posexplode(words) AS (position, word)")
        .where("position > 0")
        .selectExpr(
            "shape_id",
            "position",
            "word",
            "whole ^ xxhash64(position, word) AS context",
        )
    )
    variable_contexts = (
        words.groupBy("context", "position")
        .agg(
            *exprs(
                f"count(*) >= {min_variants} OR bool_or(word = '{WILDCARD}') AS varies"
            )
        )
        .where("varies")
    )
    variable_words = skew_safe_join(
        words, variable_contexts, "context", "position", how="semi"
    ).where(f"word != '{WILDCARD}'")
    variable_positions = variable_words.groupBy("shape_id").agg(
        *exprs("collect_list(position) AS learned")
    )
    masked = shapes.join(variable_positions, "shape_id", "left").selectExpr(
        "shape_id",
        "shape",
        f"transform(words, (word, i) -> if(array_contains(learned, i), '{WILDCARD}', word)) AS words",
    )
    collapsed_expr = (
        rf"regexp_replace(array_join(words, ' '), r'(\Q{WILDCARD}\E)(?: \1)++', '$1')"
    )
    return masked.selectExpr(
        "shape_id",
        "shape",
        f"regexp_replace({collapsed_expr}, r'{_REPEATED_PHRASE}', '$1 {REPEAT_MARKER}') AS template",
        "xxhash64(template) AS template_id",
        f"transform(words, word -> word = '{WILDCARD}') AS slots",
    )


def match_runs(normalized_lines: DataFrame, shape_templates: DataFrame) -> DataFrame:
    """Return one row per run and matched template, with the ``variables`` of the first matching line."""
    first_matches = (
        skew_safe_join(normalized_lines, shape_templates, "shape_id", how="inner")
        .groupBy("run_id", "template_id")
        .agg(
            *exprs(
                "min_by(struct(line_no, text, slots), line_no) AS line",
                "min(logged_at) AS logged_at",
            )
        )
    )
    variables = "filter(split(line.text, ' '), (word, i) -> line.slots[i])"
    return first_matches.selectExpr(
        "run_id",
        "template_id",
        "line.line_no",
        "logged_at",
        f"{variables} AS variables",
    )


def build_template_catalog(
    matches: DataFrame,
    shape_templates: DataFrame,
    rare_share: float = RARE_SHARE,
    new_days: int = NEW_DAYS,
) -> DataFrame:
    """Return one row per template, flagged as rare if in under ``rare_share`` of runs and new if first seen recently."""
    template_stats = matches.groupBy("template_id").agg(
        *exprs(
            "count(*) AS n_runs",
            "min(logged_at) AS first_seen",
            "min_by(variables, run_id) AS example",
        )
    )
    log_stats = matches.selectExpr(
        "struct(count(DISTINCT run_id) AS n_runs, min(logged_at) AS began, "
        f"max(logged_at) - INTERVAL {new_days} DAYS AS lately)"
    )
    templates = shape_templates.selectExpr("template_id", "template").distinct()
    return (
        templates.join(template_stats, "template_id")
        .withColumn("log", log_stats.scalar())
        .selectExpr(
            "* EXCEPT (log)",
            f"n_runs < {rare_share}D * log.n_runs AS is_rare",
            "first_seen > log.lately AND log.began <= log.lately AS is_new",
        )
    )


def flag_runs(matches: DataFrame, templates: DataFrame) -> DataFrame:
    """Join :func:`match_runs` rows to :func:`build_template_catalog` rows, marking rare or new ones as ``flagged``."""
    return skew_safe_join(matches, templates, "template_id").selectExpr(
        "run_id",
        "line_no",
        "template_id",
        "template",
        "variables",
        "is_rare",
        "is_new",
        "is_rare OR is_new AS flagged",
    )
