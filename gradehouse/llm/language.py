"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a labelled sample. A document is greedily parsed
into the longest phrases found in that sample. Encoding a phrase costs about log2(sample length)
bits, which normalises for sample size. The language with the lowest total cost is predicted.

Texts are normalised to lowercase UTF-8, with each run of ASCII non-letters collapsed to one space.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.llm.batches import flatten_text_bytes, slice_texts_by_bytes
from gradehouse.llm.columns import draw, matches
from gradehouse.llm.suffix_automata import CrossParser, suffix_automaton
from gradehouse.operators.staging import create_small_df

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_PASSAGE_CHARS = 250
_MIN_SAMPLE_BYTES = 4 * _PASSAGE_CHARS + 1
_MIN_DRAWN_DOCUMENTS = 500
_PHRASE_LENGTH_BITS = 4
_SLICE_BYTES = 2**24
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b) in ascii_lowercase else _SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and per-phrase bit cost of each language, sorted by language name."""

    languages: tuple[str, ...]
    automata: tuple[np.ndarray, ...]
    phrase_bits: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a ``(lang_pred, score, bits_per_byte)`` struct based only on the full text.

        ``score`` is the predicted language's probability relative to the other languages and a
        raw-byte baseline, so it is near 0 for an unseen script. Ties are broken by language name.
        Returns ``(und, 0, null)`` if the text is null or has no letters, or if the model is empty.
        """
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
                _PREDICTION_SCHEMA
            )

        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = CrossParser(self.automata)
            for texts in batches:
                chunks = slice_texts_by_bytes(texts, _SLICE_BYTES)
                yield pa.concat_arrays(
                    [self._judge(parser, texts[chunk]) for chunk in chunks]
                )

        predict_udf = F.arrow_udf(predict_language, _PREDICTION_SCHEMA)
        # Mark as nondeterministic so filter pushdown cannot duplicate the UDF and parse texts twice.
        return predict_udf.asNondeterministic()(_preprocess_text(text))

    def _judge(self, parser: CrossParser, texts: pa.Array) -> pa.StructArray:
        data, offsets = _normalise_texts(texts)
        lengths = np.diff(offsets)
        bits = parser.count_phrases(data, offsets) * self.phrase_bits
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        log_evidence = np.logaddexp2(
            np.logaddexp2.reduce(-bits, axis=1), -8.0 * lengths
        )
        label_indices = np.where(is_empty, len(self.languages), bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.languages, UNDETERMINED]).take(label_indices),
                pa.array(np.where(is_empty, 0.0, np.exp2(-min_bits - log_evidence))),
                pa.array(min_bits / np.maximum(lengths, 1), mask=is_empty),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def train_language_model(
    labelled_docs: DataFrame,
    language_bytes: int = 50_000,
    total_bytes: int = 400_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identifier on rows with a non-null ``lang`` and a letter in ``text``.

    Args:
        language_bytes: maximum size of each language's sample, which consists of distinct passages
            sampled from across its documents.
        total_bytes: maximum combined sample size, which bounds the model sent to tasks. It is
            split equally and must allow just over 1,000 bytes per language.
    """
    samples = dict(
        sorted(
            _collect_language_samples(labelled_docs, language_bytes, total_bytes, seed)
        )
    )
    # A phrase is encoded as a sample offset or a literal byte, plus a length.
    code_counts = np.array([len(sample) + 256 for sample in samples.values()])
    automata = tuple(map(suffix_automaton, samples.values()))
    return LanguageModel(
        tuple(samples), automata, np.log2(code_counts) + _PHRASE_LENGTH_BITS
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, bits_per_byte)`` per row, including duplicates.

    See ``LanguageModel.predict`` for the handling of ties and null, empty or long texts. Null IDs
    pass through, other columns are ignored, and empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows in the given languages (default: all model languages), preserving all columns.

    Texts with no letters are always dropped. An empty model keeps all other rows.
    """
    if not model.languages:
        return documents.where(_preprocess_text(F.col("text")).isNotNull())
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return (
        documents.select(
            F.struct("*").alias("row"), model.predict(F.col("text")).alias("found")
        )
        .where(
            F.col("found.lang_pred").isin(*allowed)
            & (F.col("found.score") >= min_score)
        )
        .select("row.*")
    )


def _collect_language_samples(
    labelled_docs: DataFrame, language_bytes: int, total_bytes: int, seed: int
) -> Iterator[tuple[str, bytes]]:
    valid_docs = labelled_docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    lang_stats = valid_docs.groupBy("lang").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    lang_stats = lang_stats.take(total_bytes // _MIN_SAMPLE_BYTES + 1)
    byte_budget = min(language_bytes, total_bytes // max(len(lang_stats), 1))
    if byte_budget < _MIN_SAMPLE_BYTES:
        raise ValueError("the bounds leave too little text per language")
    sample_rates = [
        (lang, max(10 * byte_budget / n_bytes, _MIN_DRAWN_DOCUMENTS / n_docs))
        for lang, n_docs, n_bytes in lang_stats
    ]
    sample_rates = create_small_df(
        labelled_docs.sparkSession, sample_rates, "lang string, rate double"
    )
    sampling_window = Window.partitionBy("lang").orderBy(
        draw(seed, "passage"), "passage"
    )
    samples = (
        valid_docs.join(F.broadcast(sample_rates), "lang")
        .where(draw(seed, "doc_id", "text") < F.col("rate"))
        .select(
            "lang", F.explode(matches(F.col("text"), f"(?s).{{1,{_PASSAGE_CHARS}}}"))
        )
        .select("lang", _preprocess_text(F.col("col")).alias("passage"))
        .dropna()
        .distinct()
        .withColumn(
            "so_far", F.sum(F.octet_length("passage") + 1).over(sampling_window)
        )
        .where(F.col("so_far") <= byte_budget)
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("passage")), " "))
    )
    for lang, sample in samples.collect():
        yield lang, _normalise_texts(pa.array([sample]))[0].tobytes()


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _preprocess_text(text: Column) -> Column:
    return F.when(_has_letter(text), F.lower(text))


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[offsets < len(data)]] = True
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
