"""PII detection using weak supervision.

High-recall patterns generate candidate spans. Regex, gazetteer and context labelling functions vote on each span, and
expectation-maximisation over the corpus-wide votes estimates their accuracy. The resulting probabilistic labels train a
classifier on votes, shapes and context words. Texts are read once and never shuffled; only candidates are checkpointed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rollwright.functions.sql import literal, literals
from rollwright.llm.arrays import flatten_list_array, to_list_array
from rollwright.llm.frames import checkpoint, select_texts
from rollwright.llm.learning import LabelModel, LinearScorer, SparseRows, votes_expr
from rollwright.llm.pii_candidates import SPAN_SCHEMA, find_candidates
from rollwright.llm.spans import scan_spans

# Gazetteers: common English, German, French and Spanish names, plus street, place and organisation suffixes.
GIVEN_NAMES = """alice ana andreas anna anne antonio barbara bob carlos carmen catherine charles claire daniel david
    elizabeth emily emma hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia karen
    klaus laura linda lisa lucas luis manuel maria maría marie mark mary michael michel monika nathalie patricia paul
    peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william""".split()
SURNAMES = """anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lee lópez martin martínez meyer miller moore moreau müller petit pérez rodríguez schmidt
    schneider smith sánchez taylor thompson wagner weber williams wilson""".split()
STREET_WORDS = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
PLACE_WORDS = """bank city company corp county gmbh group inc institute kingdom ltd park river school states
    university""".split()

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "mail|e-mail|email|contact|write|correo|courriel",
    "phone": "call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono",
    "card": "card|visa|mastercard|karte|carte|tarjeta",
    "ip": "ip|ipv6|address|client|host",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives|live|living|ship|deliver",
    "name": "mr|mrs|ms|dr|prof|dear|name|named|signed|herr|frau|madame|monsieur|señor|señora",
}
NON_PII_NUMBER_KEYWORDS = (
    "order|invoice|isbn|version|serial|sku|ticket|build|tracking|part|total|chapter"
)
# Standard formats for the PII kinds that have no checksum.
STRICT_PATTERNS = {
    "email": r"[\[(]at[\])].*(\.|dot[\])] ?)[a-z]{2,}$",
    "ip": r"^(\w+:){7}\w+$|^\w{4}(:\w+)*::(\w+:)*\w+$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$",
    "phone": r"^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
}

_NUM_FEATURES = 2**16
_FIRST_WORD, _LAST_WORD = (
    f"lower(substring_index(span.value, ' ', {index}))" for index in (1, -1)
)


def _matches_for_kind(column: str, patterns: Mapping[str, str]) -> str:
    return " OR ".join(
        f"span.kind = '{kind}' AND {column} RLIKE {literal(pattern)}"
        for kind, pattern in patterns.items()
    )


def _preceding_keyword_pattern(keywords: str) -> str:
    return rf"(?U)\b({keywords})\b\W{{0,3}}(\w+\W{{1,3}}){{0,2}}$"


# (Positive, negative) vote predicates on a candidate ``span`` per labelling function. It abstains if neither holds.
LABELLERS = {
    "regex_checksum": ("span.checks_out", "NOT span.checks_out"),
    "regex_form": (
        f"span.certain OR {_matches_for_kind('span.value', STRICT_PATTERNS)}",
        f"span.kind = 'name' AND {_FIRST_WORD} = {_LAST_WORD}",
    ),
    "gazetteer_given_name": (
        f"span.kind = 'name' AND {_FIRST_WORD} IN ({literals(GIVEN_NAMES)})",
        "false",
    ),
    "gazetteer_last_word": (
        f"""span.kind = 'name' AND {_LAST_WORD} IN ({literals(SURNAMES)})
            OR span.kind = 'address' AND {_LAST_WORD} IN ({literals(STREET_WORDS)})""",
        f"span.kind IN ('name', 'address') AND {_LAST_WORD} IN ({literals(PLACE_WORDS)})",
    ),
    "context": (
        _matches_for_kind(
            "lower(span.before)",
            {
                kind: _preceding_keyword_pattern(keywords)
                for kind, keywords in CONTEXT_KEYWORDS.items()
            },
        ),
        f"NOT span.certain AND lower(span.before) RLIKE {literal(_preceding_keyword_pattern(NON_PII_NUMBER_KEYWORDS))}",
    ),
}


@dataclass(frozen=True)
class PiiModel:
    """A span classifier, the ``labellers`` whose votes it uses as features, and their estimated accuracies."""

    scorer: LinearScorer
    labellers: Mapping[str, tuple[str, str]]
    reliabilities: Mapping[str, float]


def find_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train a PII model on ``docs`` and return each row's ``doc_id`` and ``spans`` (see :func:`classify_spans`).

    Null text is treated as empty and has no spans. Texts are never truncated. Duplicate rows and rows with a null id
    are processed like any other row. Empty input returns an empty DataFrame.
    """
    candidates = checkpoint(find_candidate_spans(docs).drop("text"))
    return classify_spans(candidates, train_pii(candidates), threshold)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the candidate ``spans`` for each row of ``docs``."""
    texts = select_texts(docs)
    return texts.withColumn(
        "spans", scan_spans(find_candidates, SPAN_SCHEMA, texts["text"])
    )


def train_pii(
    candidates: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    samples_per_stratum: int = 100,
) -> PiiModel:
    """Fit the label model on all distinct candidates and the classifier on a stratified sample.

    Taking up to ``samples_per_stratum`` spans per kind and vote pattern keeps rare kinds of PII represented.
    """
    spans = candidates.selectExpr("explode(spans) AS span").selectExpr(
        "span.kind",
        "xxhash64(span.kind, span.value, span.before, span.after) AS draw",
        f"{votes_expr(labellers)} AS votes",
        f"{_features_expr(labellers)} AS slots",
    )
    spans = checkpoint(spans.distinct())
    label_model = LabelModel.from_votes(spans, len(labellers), by_class=False)
    ranked = spans.selectExpr(
        "*", "row_number() OVER (PARTITION BY kind, votes ORDER BY draw) AS turn"
    )
    sample = ranked.where(f"turn <= {samples_per_stratum}").toArrow().sort_by("draw")
    targets = label_model.posterior(
        flatten_list_array(sample["votes"])[0].reshape(-1, len(labellers))
    )
    scorer = LinearScorer.fit(
        _to_sparse_rows(sample["slots"], len(labellers)),
        targets,
        _NUM_FEATURES,
        ridge=0.01,
    )
    return PiiModel(
        scorer, labellers, dict(zip(labellers, label_model.accuracies().tolist()))
    )


def classify_spans(
    candidates: DataFrame, model: PiiModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``spans`` to those classified as PII, with fields ``kind``, ``start``, ``end``, ``certain`` and ``score``.

    A span is kept if its format marks it as ``certain`` or its score is at least ``threshold``. Spans may overlap.
    """
    scorer = model.scorer
    n_labellers = len(model.labellers)

    def score_batch(indices: pa.Array) -> pa.Array:
        return to_list_array(
            scorer.score(_to_sparse_rows(indices.flatten(), n_labellers)),
            indices.value_lengths().to_numpy(),
        )

    scores = arrow_udf(score_batch, "array<double>")(
        expr(f"transform(spans, span -> {_features_expr(model.labellers)})")
    )
    scored_sql = "zip_with(spans, scores, (span, score) -> struct(span.kind, span.start, span.end, span.certain, score))"
    pii_spans = expr(
        f"filter({scored_sql}, span -> span.certain OR span.score >= {threshold})"
    )
    return (
        candidates.withColumn("scores", scores)
        .withColumn("spans", pii_spans)
        .drop("scores")
    )


def _features_expr(labellers: Mapping[str, tuple[str, str]]) -> str:
    """Build SQL for the hashed feature indices of a ``span``: votes, kind, shape, first/last words and context words."""
    shape = r"regexp_replace(regexp_replace(span.value, '\\p{L}+', 'a'), '[0-9]', '9')"
    prev_word = r"regexp_extract(span.before, '(?U)(\\w*)\\W*$')"
    next_word = r"regexp_extract(span.after, '(?U)^\\W*(\\w*)')"
    span_features = f"array(span.kind, {shape}, {_FIRST_WORD}, {_LAST_WORD}, lower({prev_word}), lower({next_word}))"
    all_features = (
        f"concat(cast({votes_expr(labellers)} AS array<string>), {span_features})"
    )
    return f"transform({all_features}, (trait, place) -> int(pmod(xxhash64(place, trait), {_NUM_FEATURES})))"


def _to_sparse_rows(
    indices: pa.Array | pa.ChunkedArray, n_labellers: int
) -> SparseRows:
    """Build sparse feature rows. Votes get 5x the weight, so other features need many examples to override them."""
    flat_indices, sizes = flatten_list_array(indices)
    is_vote = np.arange(len(flat_indices)) % sizes.max(initial=1) < n_labellers
    return SparseRows(flat_indices, np.where(is_vote, 1.0, 0.2), sizes)
