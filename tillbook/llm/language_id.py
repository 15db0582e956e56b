"""Identify the language of a text by finding the dictionary that compresses it best.

Each language has a zstandard raw-content dictionary built from passages of labelled documents. The
whole text is compressed in independent windows, because a long text would otherwise compress mostly
against itself rather than the dictionary.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InputError
from tillbook.llm.frames import (
    bounded_sample,
    configure_arrow_batches,
    unique_column_name,
    with_struct_fields,
)
from tillbook.llm.worker_memory import releasing, releasing_per_group

UNDETERMINED = "und"

# Together with `DICTIONARY_BYTES`, this bounds the size of the collected and broadcast model.
MAX_LANGUAGES = 512
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCUMENTS = 1000

# A prediction is rejected unless it saves at least this fraction of the runner-up's bytes.
MIN_MARGIN = 0.01

_PASSAGE_BYTES = 256
_WINDOW_BYTES = 1024
_COMPRESSION_LEVEL = 5

# Zstandard stores a block uncompressed if the gain is small, so unpadded short texts would tie.
_PADDING = bytes(64)

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = MIN_MARGIN

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred, score and rejected columns, computed from `text` only.

        The score is the margin: the fraction of bytes saved relative to the next best language, or
        to no dictionary if there is only one language. A prediction below `min_margin` is
        `rejected` but still reports the best language; ties are broken in code point order. A text
        that is null or has no letters is labelled `und`, scores 0 and is rejected, as is every text
        if the model has no dictionaries.
        """
        return with_struct_fields(docs, self._prediction(docs), *_PREDICTION_TYPE.names)

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` whose prediction is not rejected, unchanged."""
        prediction_col = unique_column_name(docs, "prediction")
        predictions = docs.withColumn(prediction_col, self._prediction(docs))
        return predictions.where(~F.col(prediction_col)["rejected"]).drop(
            prediction_col
        )

    def _prediction(self, docs: DataFrame):
        broadcast_model = configure_arrow_batches(
            docs
        ).sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        @releasing
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = Classifier(broadcast_model.value)
            for texts in batches:
                yield pa.array(
                    [classifier.predict(text.as_py()) for text in texts],
                    _PREDICTION_TYPE,
                )

        return predict(F.col("text").cast("string"))


class Classifier:
    """Predicts languages using a model's compressors. Intended for use within a single task."""

    def __init__(self, model: LanguageModel):
        self.min_margin = model.min_margin
        self.compressors = {
            lang: _build_compressor(content)
            for lang, content in model.dictionaries.items()
        }
        self.plain = _build_compressor(_PADDING)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.compressors or not text or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0, True
        normalised = _normalise_text(text)
        windows = [
            normalised[start : start + _WINDOW_BYTES] + _PADDING
            for start in range(0, len(normalised), _WINDOW_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, windows)))

        (best_size, lang), *others = sorted(
            (compressed_size(compressor), lang)
            for lang, compressor in self.compressors.items()
        )
        margin = max(
            1 - best_size / (others[0][0] if others else compressed_size(self.plain)),
            0.0,
        )
        return lang, margin, margin < self.min_margin


def fit_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    min_margin: float = MIN_MARGIN,
) -> LanguageModel:
    """Fit a model on at most `sample_documents` rows (doc_id, text, lang) per language.

    The id is only used for sampling. Rows with a null language or no letters are ignored.
    """
    training_docs = labelled_docs.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    training_docs = training_docs.where(F.isnotnull("lang"))
    if training_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InputError(f"The labels name more than {MAX_LANGUAGES} languages")

    @releasing_per_group
    def compile_dictionary(sample: pa.Table) -> pa.Table:
        content = _build_dictionary(sample["text"].to_pylist(), dictionary_bytes)
        return pa.table(
            {"lang": sample["lang"][:1], "content": pa.array([content], pa.binary())}
        )

    samples = bounded_sample(
        training_docs, sample_documents, by="doc_id", per="lang"
    ).groupBy("lang")
    dictionary_rows = samples.applyInArrow(
        compile_dictionary, "lang string, content binary"
    ).collect()
    return LanguageModel(
        {lang: bytes(content) for lang, content in dictionary_rows if content},
        min_margin,
    )


def _build_dictionary(texts: list[str | None], max_bytes: int) -> bytes:
    """Concatenate distinct passages, taken round-robin so that no long text dominates."""
    passages_by_rank: defaultdict[int, set[bytes]] = defaultdict(set)
    for normalised in (
        _normalise_text(text) for text in texts if text and _LETTER_PATTERN.search(text)
    ):
        starts = range(0, len(normalised), _PASSAGE_BYTES)
        passages = {normalised[start : start + _PASSAGE_BYTES] for start in starts}
        for rank, passage in enumerate(sorted(passages, key=xxhash.xxh3_64_intdigest)):
            passages_by_rank[rank].add(passage)
    rounds = (
        sorted(passages, key=xxhash.xxh32_intdigest)
        for passages in passages_by_rank.values()
    )
    return b"".join(dict.fromkeys(passage for group in rounds for passage in group))[
        :max_bytes
    ]


def _normalise_text(text: str) -> bytes:
    """Return the text as lower-case words delimited by single spaces.

    ASCII digits and punctuation are removed because they carry little signal about the language.
    """
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use the same parameters for all languages, regardless of dictionary size.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
