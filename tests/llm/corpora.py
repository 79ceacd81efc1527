"""Test document generators. All text, credentials and personal data are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from spinweave.sources.scratch import create_local_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ul".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "ONE two",
    "ÉCOLE İstanbul ΣΟΦΟΣ Straße Kelvin",
    "école İstanbul ΣΟΦΟΣ Straße kelvin",
    "é ≠ a  b c\u0085d \x1c e\x00f 　　g \U0001f600\U0001f600 中文。",
    "it's  we'LL ''s I'd\n\n\n  x \n y's.'t 12345 ½ a.b,c!!",
    "a\n\n<|endoftext|> b<|startoftext|>c <|ENDOFTEXT|><|endoftext|",
    "aaaaaaaaaaaaaaa ....... abababababab " + "z" * 3000,
    "a b c a b c a b d\nsame\nsame\n \n \nsame \n#*$%&|<>",
    "x x x x",
    "PassWord : \"hunter2!\" token=token = abcdefg secret=short API_KEY'='A+b/c_d.e=f-g",
    "é ſecret=abcdefgh AKIA"
    + "Q7" * 8
    + " AKIA"
    + "Z" * 15
    + " x"
    + "0a" * 12
    + " "
    + "f" * 23,
    "\U0001f600 a@b.c_d@e.f @x.y@z.w no@tld ..@-.- 1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.00.1 1.2.3",
    "4111 1111-1111 1111 x 4111111111111112 y 4111  1111 1111 1111 +1 (555) 010-9999. +1 23 ٤١١",
    "7" * 5000 + " " + "a." * 2000,
]


def prose(seed, n_words=120):
    """Generate deterministic multi-line text from sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_edge_case_documents():
    """Return (doc_id, text, source) rows with sparse IDs, duplicates and one text over 1 MB."""
    long_text = prose("long", 4000)
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(12)), *[prose(0).upper()] * 16, None]
    texts += [
        long_text,
        long_text + " more",
        long_text.replace("Ba", "Be", 1),
        prose("huge", 200_000),
    ]
    sources = ["b", "B", None, "", "é", "\U0001f600", "～", "b", "b"]
    return [
        ((i - 3) * 10**17 + i, text, sources[i % 9]) for i, text in enumerate(texts)
    ]


def write_corpus(folder, rows, labels=()):
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    label_schema = pa.struct({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.Table.from_struct_array(pa.array(labels, label_schema)),
        folder / "labels.parquet",
    )
    return str(folder)


def make_documents(spark, texts):
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return create_local_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)
