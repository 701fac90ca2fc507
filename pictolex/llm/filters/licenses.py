"""Find license notices anywhere in a text, using only built-in Spark functions.

Templates are split into chunks of a few shingles, and texts into overlapping windows so that any chunk fits entirely in
one window. MinHash LSH retrieves the templates with a chunk similar to a window. The region around each candidate
window is then verified by computing the exact containment of the template's shingles. Only those regions are shuffled.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    bool_or,
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from pictolex.llm.core.documents import identity, select_texts
from pictolex.llm.filters.license_templates import TEMPLATES
from pictolex.runtime import materialize

PIECE_SHINGLES = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = WINDOW_SHINGLES - PIECE_SHINGLES + 1
MAX_SIGNATURE_LENGTH = 256
BLOCK_WORDS = 64
# Limits the broadcast size of the templates and their bands.
MAX_TEMPLATE_CHARACTERS = 1 << 20


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for a MinHash signature of ``bands`` bands with ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def reaching(cls, probability: float, jaccard: float) -> LshBanding:
        """Return the most selective banding where sets of similarity ``jaccard`` collide with at least ``probability``."""

        def with_rows(rows: int) -> LshBanding:
            return cls(
                math.ceil(math.log1p(-probability) / math.log1p(-(jaccard**rows))), rows
            )

        banding = with_rows(1)
        while (
            candidate := with_rows(banding.rows + 1)
        ).bands * candidate.rows <= MAX_SIGNATURE_LENGTH:
            banding = candidate
        return banding

    def collision_probability(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def keys(self, df: DataFrame, hashes: Sequence[Column]) -> DataFrame:
        """Explode each row into one row per band, with the ``band_key`` of its set of two or more ``hashes``.

        Each hash function is Murmur3 of the salted set member; multiplication would incur Spark's overflow checks.
        Members are columns and bands are rows, so the whole signature compiles to one short loop of generated code.
        """
        rng = random.Random(0)
        salts = [
            [rng.getrandbits(31) for _ in range(self.rows)] for _ in range(self.bands)
        ]
        members = {f"member_{n}": F.hash(member) for n, member in enumerate(hashes)}
        band_salts = array(*(struct(*map(lit, band)) for band in salts))
        salt_cols = [f"salt_{row}" for row in range(self.rows)]
        banded = df.withColumns(members).select(
            "*", inline(band_salts).alias(*salt_cols)
        )
        minhashes = [
            least(*(F.hash(col(name).bitwiseXOR(col(salt))) for name in members))
            for salt in salt_cols
        ]
        return banded.select(
            *df.columns, xxhash64(salt_cols[0], *minhashes).alias("band_key")
        )


@dataclass(frozen=True)
class LicenseScanner:
    """Scans documents for the license notices in ``templates``, given as (license, text) pairs.

    Words are lowercased runs of letters and digits. Shingles have ``shingle_words`` words; shorter templates are
    shingled at the length of the shortest template. A window that contains ``min_containment`` of a chunk retrieves
    its template with at least ``retrieval_probability``.
    """

    templates: Sequence[tuple[str, str]] = TEMPLATES
    shingle_words: int = 5
    min_containment: float = 0.8
    retrieval_probability: float = 0.9999

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, license, containment, start_word, end_word) for the best match per document and license.

        Word offsets are zero-based and end-exclusive. Among overlapping matches, the one with the highest containment,
        then the most shingles, is kept; ties are all reported. Documents without a match, including empty and null
        ones, produce no rows. Rows with the same id and text are reported once, and null ids are preserved.
        Texts are never truncated, other columns are ignored, and empty input gives an empty result.
        """
        templates = self._catalogue(docs.sparkSession)
        chunks = _explode_windows(templates, PIECE_SHINGLES, PIECE_SHINGLES)
        chunk_size = size(array_distinct(array(*_shingle_window(PIECE_SHINGLES))))
        min_chunk_size, widths = chunks.agg(
            F.min(chunk_size), collect_set("width")
        ).first()
        banding = self.banding(min_chunk_size or 1)
        widths = sorted(widths) or [self.shingle_words]

        texts = select_texts(docs).select(
            identity().alias("identity"), _words("text").alias("words")
        )
        per_width = texts.withColumn("width", explode(lit(widths)))
        windows = banding.keys(
            _explode_windows(per_width, WINDOW_SHINGLES, WINDOW_STEP),
            _shingle_window(WINDOW_SHINGLES),
        )
        template_bands = banding.keys(chunks, _shingle_window(PIECE_SHINGLES)).select(
            "band_key",
            "template",
            col("start").alias("piece_start"),
            _n_shingles().alias("length"),
        )
        regions = _candidate_regions(
            windows.join(broadcast(template_bands), "band_key")
        )
        return _best_matches(
            _suppress_overlapping_matches(self._verified(regions, templates))
        )

    def banding(self, chunk_size: int) -> LshBanding:
        """Choose a banding for the worst case: the smallest chunk, barely contained in an otherwise unrelated window."""
        overlap = math.ceil(self.min_containment * chunk_size)
        return LshBanding.reaching(
            self.retrieval_probability,
            overlap / (WINDOW_SHINGLES + chunk_size - overlap),
        )

    def _catalogue(self, spark: SparkSession) -> DataFrame:
        """Return (template, license, words, width) for each template with at least one word."""
        if sum(len(text or "") for _, text in self.templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
            )
        templates_json = json.dumps(
            [{"license": name, "text": text} for name, text in self.templates]
        )
        exploded = posexplode(
            from_json(
                lit(templates_json), "array<struct<license: string, text: string>>"
            )
        )
        indexed = spark.range(1, numPartitions=1).select(
            exploded.alias("template", "entry")
        )
        tokenized = indexed.select(
            "template", "entry.license", _words("entry.text").alias("words")
        )
        tokenized = tokenized.filter(size("words") > 0)
        min_length = (
            tokenized.agg(F.min(size("words"))).first()[0] or self.shingle_words
        )
        width = when(size("words") < self.shingle_words, min_length).otherwise(
            self.shingle_words
        )
        return materialize(tokenized.withColumn("width", width))

    def _verified(self, regions: DataFrame, templates: DataFrame) -> DataFrame:
        shingle_sets = templates.select(
            "template", "license", "width", array_distinct(_shingles()).alias("wanted")
        )
        joined = regions.join(broadcast(shingle_sets), "template").withColumn(
            "region", _shingles()
        )
        joined = joined.withColumn("found", array_intersect("region", "wanted"))
        containment = size("found") / size("wanted")

        def word_offset(shingle: Column) -> Column:
            return (col("region_start") + array_position("region", shingle) - 1).cast(
                "int"
            )

        return joined.filter(containment >= self.min_containment).select(
            "identity",
            "license",
            containment.alias("containment"),
            size("found").alias("n_shingles"),
            word_offset(try_element_at("found", lit(1))).alias("start_word"),
            (word_offset(try_element_at("found", lit(-1))) + col("width")).alias(
                "end_word"
            ),
        )


def _words(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^\p{L}\p{N}]+"), "")


def _n_shingles() -> Column:
    return size("words") - col("width") + 1


def _shingle_at(place: Column) -> Column:
    """Hash the ``width`` consecutive ``words`` starting at the zero-based offset ``place``."""
    return xxhash64(F.slice("words", place + 1, col("width")))


def _shingles() -> Column:
    """Return all shingles of a template or region.

    Spark evaluates ``transform`` without codegen, so full texts use ``_shingle_window`` instead.
    """
    return transform(
        when(_n_shingles() > 0, sequence(lit(0), _n_shingles() - 1)), _shingle_at
    )


def _shingle_window(length: int) -> list[Column]:
    """Return ``length`` shingles beginning at ``start``, padding past the end with the last shingle."""
    return [
        _shingle_at(least(col("start") + n, _n_shingles() - 1)) for n in range(length)
    ]


def _explode_windows(df: DataFrame, length: int, step: int) -> DataFrame:
    """Explode each row into one row per shingle window ``start``. The last window ends at the last shingle."""
    last_start = greatest(_n_shingles() - length, lit(0))
    starts = when(_n_shingles() > 0, sequence(lit(0), last_start + step - 1, lit(step)))
    return df.select("*", explode(starts).alias("start")).withColumn(
        "start", least("start", last_start)
    )


def _candidate_regions(collisions: DataFrame) -> DataFrame:
    """Extract the words at the template's estimated position, with padding to allow for edits.

    Region starts are snapped to a grid so that regions from neighbouring windows can be deduplicated.
    """
    padding = greatest(lit(WINDOW_SHINGLES), (col("length") / 4).cast("int"))
    estimated_start = col("start") - col("piece_start")
    start = greatest(estimated_start - pmod(estimated_start, padding) - padding, lit(0))
    words = F.slice("words", start + 1, col("length") + 4 * padding + col("width") - 1)
    return collisions.select(
        "identity", "template", start.alias("region_start"), words.alias("words")
    ).distinct()


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Return (identity, license, merit, start_word, end_word) for matches that overlap no higher-ranked match.

    Matches are compared within each block of words they span, so the collected arrays do not grow with the document.
    """
    start = col("start_word")
    end = col("end_word")
    fields = ["license", "merit", "start_word", "end_word"]
    blocks = explode(
        sequence(floor(start / BLOCK_WORDS), floor((end - 1) / BLOCK_WORDS))
    )
    exploded = matches.select(
        "*", struct("containment", "n_shingles").alias("merit"), blocks.alias("block")
    )
    grouped = exploded.groupBy("identity", "block").agg(
        collect_set(struct(*fields)).alias("rivals")
    )

    def suppresses_match(other: Column) -> Column:
        return (
            (other["merit"] > col("merit"))
            & (other["start_word"] < end)
            & (start < other["end_word"])
        )

    flagged = grouped.select("*", inline("rivals")).withColumn(
        "is_beaten", exists("rivals", suppresses_match)
    )
    match_flags = flagged.groupBy("identity", *fields).agg(
        bool_or("is_beaten").alias("is_beaten")
    )
    return match_flags.filter(~col("is_beaten")).drop("is_beaten")


def _best_matches(matches: DataFrame) -> DataFrame:
    sort_key = struct(
        "merit", (-col("start_word")).alias("earliness"), "start_word", "end_word"
    )
    best = matches.groupBy("identity", "license").agg(F.max(sort_key).alias("best"))
    return best.select(
        "identity.doc_id",
        "license",
        "best.merit.containment",
        "best.start_word",
        "best.end_word",
    )
