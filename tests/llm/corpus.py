"""Small test corpora. All text, including the PII, is synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def random_text(seed: int, num_words: int = 100, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "one two",
    "one two three",
    "Écru écru ÉCRU İstanbul. straße, ΟΔΟΣ é ́x",
    "no\xa0break wide\x1cfield\x85next\x00nul",
    "\U0001f9f5 汉字没有空格 \U0001f9f5 ann@example.org \U0001f9f5",
    "it's <|endoftext|> <|ENDOFTEXT|> we'll x'S... 3.14!",
    "12345 !!! ???",
    "again " * 5000,
    "x" * 70_000,
    random_text(1, 150_000),
    replace_random_words(random_text(1, 150_000), 100, 2),
    random_text(3),
    random_text(3),
    random_text(4)
    + "\nLicensed under CC BY-NC 4.0.\nCall +44 20 7946 0958 or 10.0.0.1",
]


def documents(texts, ids=None, sources=("web",), langs=("en",)) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": langs[i % len(langs)],
            "source": sources[i % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]


def make_frame(spark, rows, table: str = "documents"):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    ids = [-(2**63), 2**63 - 1, 2**63 - 2, *range(-3, 100, 5)]
    label_pairs = [(0, 0), (1, 1), (1, 0), (None, 0), (1, None), (1, 0)]
    pages = [None, "", "plain words", "<p>open <b>tags", "<div>" * 3000 + "deep"]
    pages += ["<![x[ <a <", "<nav>"]
    vectors = [
        [0.5, -0.25],
        [0.5, -0.25],
        [0.5],
        [],
        [0.0, 0.0],
        [-0.001, 3.0, 1.0],
        None,
    ]
    vectors += [
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1000.0, 2.0],
    ]
    return write_tables(
        output_dir,
        documents=documents(
            EDGE_CASE_TEXTS, ids, ("b", None, "B", "", "é"), ("en", None, "xx")
        ),
        labels=[
            dict(
                zip(
                    SCHEMAS["labels"].names,
                    (doc_id, *label_pairs[i % len(label_pairs)]),
                )
            )
            for i, doc_id in enumerate(ids)
        ],
        pages=[
            {"page_id": i, "url": None, "html": html} for i, html in enumerate(pages)
        ],
        embeddings=[
            {"vec_id": 25 * i - 50, "embedding": vector}
            for i, vector in enumerate([*vectors, None, *vectors])
        ],
    )
