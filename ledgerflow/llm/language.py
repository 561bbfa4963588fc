"""Identify languages by cross-parsing: how few phrases of a language's sample text spell the document?

A suffix automaton per language holds the words of labelled texts. A document is
parsed, word by word, into the longest runs that each automaton knows; the
language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.automaton import SuffixAutomaton
from ledgerflow.llm.words import SPACED_LOWER, slices, texts_of, words_of
from ledgerflow.llm.worker import keep

#: Labelled texts read per language.
SAMPLE_TEXTS = 30
#: Words whose phrases a worker remembers.
MEMORY = 300_000
UNKNOWN = "und"


def letters_of(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


def phrases(machine: SuffixAutomaton, word: str) -> int:
    """Into how many longest known runs the word, between two blanks, is parsed."""
    count, state = 0, 0
    for letter in f" {word} ":
        if state and letter in machine.next[state]:
            state = machine.next[state][letter]
        else:
            count, state = count + 1, machine.next[0].get(letter, 0)
    return count


def learn(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> dict[str, str]:
    """All words of ``texts`` labelled texts per language, chosen by a hash of the id.

    The texts are chosen by ids alone and only then read, and each different word
    comes to the driver once: as much as ``texts`` texts per language hold at most.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id").alias("_a"), F.xxhash64("doc_id", "text").alias("_b"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_a", "_b"))
    chosen = labelled.select("lang", "_a", "_b", rank.alias("_rank")).where(F.col("_rank") <= texts).select("lang", "_a", "_b").distinct()
    read = labelled.join(F.broadcast(chosen), ["lang", "_a", "_b"], "left_semi")
    found: dict[str, set[str]] = {}
    for row in read.select("lang", F.explode(F.split("text", r"(?U)\s+")).alias("word")).distinct().toLocalIterator():
        found.setdefault(row.lang, set()).add(letters_of(row.word))
    return {lang: f" {' '.join(sorted(words - {''}))} " for lang, words in found.items() if words - {""}}


class Parser:
    """Phrase counts of words in every language, remembered by word code."""

    def __init__(self, samples: tuple[str, ...]):
        self.machines = [SuffixAutomaton(f" {word} " for word in text.split()) for text in samples]
        self.known: dict[int, bytes] = {}

    def _count(self, word: bytes) -> bytes:
        text = letters_of(word.decode())
        return np.array([len(text), *(phrases(m, text) if text else 0 for m in self.machines)], np.int32).tobytes()

    def totals(self, column: pa.Array) -> np.ndarray:
        """For each text its letters and its phrases in each language."""
        out = np.zeros((len(column), len(self.machines) + 1), np.int64)
        for first, part in slices(texts_of(column)):
            words = words_of(part, SPACED_LOWER)
            codes, once, inverse = np.unique(words.code, return_index=True, return_inverse=True)
            if len(self.known) > MEMORY:
                self.known.clear()
            data, counts = part.data.tobytes(), []
            for code, a, b in zip(codes.tolist(), words.start[once].tolist(), words.end[once].tolist(), strict=True):
                found = self.known.get(code)
                if found is None:
                    found = self.known[code] = self._count(data[a:b])
                counts.append(found)
            table = np.frombuffer(b"".join(counts), np.int32).reshape(len(codes), out.shape[1])
            for k in range(out.shape[1]):
                out[first : first + len(part.bounds) - 1, k] = np.bincount(words.row, table[:, k][inverse], len(part.bounds) - 1)
        return out


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its text alone.

    The score is the winner's lead: 1 minus its phrases over those of the
    runner-up (1 if only one language is known). Texts that are null or have no
    letter, and all texts if no language is known, get ``und`` and 0. Ties go to the
    first language in alphabetical order. Earlier columns of these names are replaced.
    """
    samples = dict(sorted(samples.items()))
    names = np.array([*samples, UNKNOWN], object)

    def predict(batches):
        parser = keep(Parser, tuple(samples.values()))
        for batch in batches:
            totals = parser.totals(batch["text"])
            letters, counts = totals[:, 0], totals[:, 1:]
            if counts.shape[1] == 0:
                best, lead = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            else:
                best = counts.argmin(1)
                ranked = np.sort(counts, 1)
                lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if counts.shape[1] > 1 else np.ones(len(batch))
            best = np.where(letters > 0, best, len(samples))
            columns = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best].tolist(), pa.string()), pa.array(np.where(letters > 0, lead, 0.0))],
                names=[n for n in batch.schema.names if n not in ("lang_pred", "score")] + ["lang_pred", "score"],
            )

    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")
