"""Detection and redaction of credentials in text, including multi-part credentials.

Strong patterns are reported wherever they match. A username, host or high-entropy token is harmless alone, so these
weak candidates are reported only if an interval join finds a complementary part nearby in the same scope: a secret for
an identifier or endpoint, and an identifier or endpoint for a secret. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.corpus import (
    apply_span_edits,
    deduplicate_by_doc_id,
    let,
    text_or_empty,
)
from shoplake.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex detector that selects leftmost non-overlapping matches whose `group` has at least `min_length` characters.

    `clue` is a cheap prefilter: only texts that match it are searched for `pattern`, so every match of `pattern` must
    contain a match of `clue`.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    clue: str = ""
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"""[^\s"',;]"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = "p(?:assword|asswd|assphrase|wd)|secret(?:_key)?"
_ACCOUNT_NAMES = "user(?:_?name)?|login|(?:client|account|key)_id"
_HOST_NAMES = "host(?:name)?|endpoint(?:_url)?|server"
_SERVICE_SCHEMES = "postgres(?:ql)?|mysql|mongodb|rediss?|amqps?|s?ftp|ssh|s3"
# At least 32 base64 characters, including a lowercase letter, an uppercase letter and a digit.
_HIGH_ENTROPY_TOKEN = r"(?<![\w+/])(?=[\w+/]{32})(?=[\w+/]*?[a-z])(?=[\w+/]*?[A-Z])(?=[\w+/]*?[0-9])[\w+/]+={0,2}"
_SECRET_ASSIGNMENT = f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}([a-z0-9+/_.=-]+)"

DETECTORS = (
    Detector(
        "assign", SECRET, True, _SECRET_ASSIGNMENT, clue="[:=]", group=2, min_length=12
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{16,}"),
    Detector(
        "password",
        SECRET,
        False,
        f"(?i)(?:{_WEAK_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{4,}}",
        clue="[:=]",
    ),
    Detector("opaque", SECRET, False, _HIGH_ENTROPY_TOKEN, clue="[0-9]"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        f"(?i)(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}+",
        clue="[:=]",
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        f"(?i)(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}+",
        clue="[:=]",
    ),
    Detector(
        "service",
        ENDPOINT,
        False,
        f"(?:{_SERVICE_SCHEMES})://{_VALUE_CHAR}+",
        clue="://",
    ),
)

# A scope ends at a blank line, and before a section header such as `[production]`.
SCOPE_BREAK = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\])"
# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 256
REDACTION = "[REDACTED]"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id` and credential `spans`, sorted by start offset and then by detector order.

    A span has `start` and `end` (in code points, end exclusive), `kind`, `strong`, and `linked`, which is true if a
    complementary part is within `reach` characters. Null and empty texts have no spans, and long texts are scanned in
    full. Other columns are ignored, and empty input returns no rows. See `deduplicate_by_doc_id` for the handling of
    null and duplicate ids.
    """
    docs = deduplicate_by_doc_id(docs)
    span = F.struct("start", "detector", "end", "kind", "strong", "linked")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)),
        lambda finding: finding.dropFields("detector"),
    )
    spans = (
        _get_findings(docs, detectors, reach)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    return (
        docs.select("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    spans_as: str | None = None,
) -> DataFrame:
    """Replace the spans from `find_secrets` with `REDACTION`, merging overlapping and adjacent spans first.

    All columns are preserved, and texts without findings are unchanged. If set, `spans_as` names a column to add or
    replace with the merged spans.
    """
    docs = deduplicate_by_doc_id(docs)
    window = Window.partitionBy("doc_id").orderBy("start", "detector")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    findings = _get_findings(docs, detectors, reach).withColumn(
        "run", F.count_if(F.col("start") > prev_max_end).over(window)
    )
    merged = findings.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return apply_span_edits(
        docs,
        spans,
        lambda text, ranges: F.array_join(_split_around_spans(text, ranges), REDACTION),
        spans_as,
    )


def _get_findings(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return the candidates that are strong or linked to a complementary part.

    The interval join is binned into cells of `reach` characters. A candidate's search range is longer than a cell, so it
    overlaps a part in that cell if and only if it overlaps the combined extent of the cell's parts. This avoids a
    pairwise join where candidates are dense.
    """
    if reach < 1:
        raise ValueError("The reach must be at least one character")
    candidates = _find_candidates(docs, detectors)
    is_secret = F.col("role") == SECRET

    def explode_cells(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    extents = (
        candidates.withColumn("cell", explode_cells(F.col("start"), F.col("end")))
        .groupBy("doc_id", "scope", "cell", is_secret.alias("of_secrets"))
        .agg(F.min("start").alias("earliest"), F.max("end").alias("latest"))
    )
    low = F.col("start") - reach
    high = F.col("end") + reach
    probes = candidates.withColumn("cell", explode_cells(low, high)).withColumn(
        "of_secrets", ~is_secret
    )
    joined = probes.join(extents, ["doc_id", "scope", "cell", "of_secrets"], "left")
    is_linked = F.count_if((F.col("earliest") <= high) & (F.col("latest") >= low)) > 0
    return (
        joined.groupBy(*candidates.columns)
        .agg(is_linked.alias("linked"))
        .filter(F.col("strong") | F.col("linked"))
    )


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every match with its `start`, `end` and `scope`, using a single scan of the texts.

    Spark doesn't expose match offsets, so they are computed as a running sum of match and gap lengths.
    """
    text = text_or_empty()
    all_hits = F.concat(
        *(
            _extract_matches(text, detector, detector_index)
            for detector_index, detector in enumerate(detectors)
        )
    )
    breaks = _extract_matches(text, Detector("break", "", False, SCOPE_BREAK), -1)
    matches = docs.select(
        "doc_id",
        F.inline(
            let(all_hits, lambda hits: F.when(F.size(hits) > 0, F.concat(hits, breaks)))
        ),
    )

    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("doc_id", "detector").orderBy("number")
    )
    with_offsets = (
        matches.repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
    )
    scope = F.count_if(F.col("detector") < 0).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    candidates = with_offsets.withColumn("scope", scope).filter(
        F.col("valid") & (F.col("detector") >= 0)
    )
    return materialize(
        candidates.select(
            "doc_id", "scope", "start", "end", "detector", "kind", "role", "strong"
        )
    )


def _extract_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(detector.pattern), group)

    def build_match_structs(matches: Column, gaps: Column, values: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                F.lit(detector_index).alias("detector"),
                *(
                    F.lit(getattr(detector, name)).alias(name)
                    for name in ("kind", "role", "strong")
                ),
                index.alias("number"),
                F.length(F.get(gaps, index)).alias("gap"),
                F.length(match).alias("size"),
                (F.length(F.get(values, index)) >= detector.min_length).alias("valid"),
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        values = extract_group(detector.group) if detector.group else matches
        gaps_and_values = F.array(F.split(text, detector.pattern, -1), values)
        match_structs = let(
            gaps_and_values, lambda pair: build_match_structs(matches, pair[0], pair[1])
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return F.when(
        text.rlike(detector.clue), let(extract_group(0), annotate_matches)
    ).otherwise(F.array())


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments around sorted spans. Fixed-width UTF-32 allows slicing without scanning from the start."""

    def split_encoded(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            code_units = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), code_units), "UTF-32")

        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(text)),
            extract_segment,
        )

    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), split_encoded)
