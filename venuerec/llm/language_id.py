"""Language identification by compression (Benedetto, Caglioti and Loreto, 2002).

Sample text for each language serves as a raw-content Zstandard dictionary. Each text is compressed with every
dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too low.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.llm.batches import iter_utf8_bytes
from venuerec.llm.corpus import with_struct_fields
from venuerec.runtime.sizing import ensure_parallelism

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Together with the sample size, this bounds how much data is collected and broadcast.
MAX_LANGUAGES = 512

# Compress texts in chunks of this size; otherwise a long text would soon act as its own dictionary.
CHUNK_BYTES = 4096

# Makes very short texts compressible; Zstandard would otherwise store them raw for every language.
PADDING = bytes(64)

COMPRESSION_LEVEL = 6
MIN_MATCH_BYTES = 4


def train_dictionaries(
    docs: DataFrame, max_excerpts: int = 256, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build one compression dictionary per `lang`, ordered from most to least frequent language.

    Each dictionary is a bounded sample: at most `max_excerpts` substrings of `excerpt_chars` characters, each
    from a random offset in a random distinct text. Rows with a null language or no letters are ignored.
    """
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text"
    )
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts_by_lang = dict(
        counts.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    if not counts_by_lang:
        return {}

    # `turn` approximates a text's rank in a random ordering of the texts in its language.
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 11)
    text_count = F.map_from_arrays(
        F.lit(list(counts_by_lang)), F.lit(list(counts_by_lang.values()))
    )[F.col("lang")]
    start = 1 + text_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substr("text", start.cast("int"), F.lit(excerpt_chars))
    sample = labelled.select(
        "lang", (text_hash / 2**53 * text_count).alias("turn"), excerpt.alias("excerpt")
    )
    excerpts_by_lang: dict[str, list[str]] = {lang: [] for lang in counts_by_lang}
    for row in (
        sample.filter(F.col("turn") < 2 * max_excerpts)
        .distinct()
        .orderBy("turn")
        .take(2 * max_excerpts * len(counts_by_lang))
    ):
        excerpts_by_lang[row.lang].append(row.excerpt)
    return {
        lang: _normalize_text(" ".join(texts[:max_excerpts]))
        for lang, texts in excerpts_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each full text independently and add `lang_pred`, `score` and `rejected`.

    The score is the margin: the best language's relative saving in compressed size over the runner-up, from
    0 to 1. With a single language, the runner-up is a no-dictionary baseline. Margins below `min_margin` are
    rejected, as are ties, which predict the language listed first. Null texts and texts without letters are
    rejected as 'und' with score 0, as are all texts if `dictionaries` is empty. Duplicate rows get equal results.
    """
    return with_struct_fields(
        ensure_parallelism(docs),
        _predict_language(docs.sparkSession, dictionaries, min_margin),
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the documents that `identify_language` rejects, leaving the rest unchanged."""
    return ensure_parallelism(docs).filter(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = [
                classifier.classify(text.decode(errors="replace"))
                for text in iter_utf8_bytes(texts)
            ]
            margins = np.array([margin for _, margin in predictions], np.float64)
            languages = pa.array([language for language, _ in predictions], pa.string())
            rejected = (margins < min_margin) | (margins == 0)
            yield pa.StructArray.from_arrays(
                [languages, margins, rejected], ["lang_pred", "score", "rejected"]
            )

    return classify_batches(F.col("text").cast("string"))


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        contents = [*dictionaries.values(), *[PADDING] * (len(dictionaries) == 1)]
        self._encoders = [_build_compressor(content) for content in contents]

    def classify(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        chunks = [
            data[start : start + CHUNK_BYTES] + PADDING
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        compressed_sizes = [
            sum(len(encoder.compress(chunk)) for chunk in chunks)
            for encoder in self._encoders
        ]
        best_index = min(range(len(self._languages)), key=compressed_sizes.__getitem__)
        best_size = compressed_sizes.pop(best_index)
        return self._languages[best_index], max(
            0.0, 1 - best_size / min(compressed_sizes)
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH_BYTES,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()
