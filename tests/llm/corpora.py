"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é\u00a0😀 \x00\x1f İß",
    "a " * 300,
    "\n\nx\n\nx\n",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, sources=("web",)):
    """Build a DataFrame from ``texts`` (a list, or a dict by ID), assigning sources round-robin."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    rows = [
        (doc_id, text, "en", sources[index % len(sources)], text and len(text) or 0)
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    return make_documents_df(spark, rows).repartition(3)


def make_documents_df(spark, rows):
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def stored(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_texts(folder):
    return {row["doc_id"]: row["text"] for row in stored(folder)}


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_text(rng, num_words, vocab_size=3000):
    """Generate random words of one to three syllables, skewed towards low vocabulary indices."""
    syllables = "ba ke li mo nu ra se ti vo de an el or us é".split()

    def build_word(index):
        quotient, remainder = divmod(index, len(syllables))
        return syllables[remainder] + (build_word(quotient - 1) if quotient else "")

    return " ".join(
        build_word(int(vocab_size * rng.random() ** 2)) for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            generate_text(rng, 1)
        ] * rng.randrange(2)
    return " ".join(words)


def generate_repetitive_texts(seed, originals=25):
    """Generate texts by random ID, with duplicates, edit chains, shared passages and repetition."""
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "x" * 333,
        f"{passage}\n{passage}\t{passage}",
    ]
    for _ in range(originals):
        text = generate_text(rng, rng.choice([2, 4, 19, 20, 21, 60, 150, 400]))
        if rng.random() < 0.3:
            text = f"{text}\n{passage}  {generate_text(rng, 5)}"
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            texts.append(
                apply_random_edits(rng, rng.choice([text, texts[-1]]), rng.randrange(6))
            )
    ids = rng.sample([*range(-50, 3 * len(texts)), 2**62], len(texts))
    return dict(zip(ids, texts))
