"""Fixtures for small edge-case and empty text corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import generate_low_quality_text, generate_prose

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}
# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "row size shard slot point range unit id fingerprint spans overlap merit window band epoch part a.b".split()


def _make_edge_case_rows():
    rng = random.Random(7)
    texts = [
        (
            generate_low_quality_text(rng, i)
            if i % 5 == 0
            else generate_prose(rng, rng.randint(60, 200))
        )
        for i in range(120)
    ]
    question = generate_prose(rng, 25)
    long_text = generate_prose(rng, 3000)
    # The contact details and chat turns are synthetic test data.
    texts += [
        *(
            None,
            "",
            " \n\t ",
            "One",
            "two words",
            "😀 é İ \x00 ß",
            texts[1],
            texts[1],
            texts[1].upper(),
        ),
        *(
            long_text,
            long_text + " more",
            f"{texts[2]} {question.upper()} {texts[3]}",
            generate_prose(rng, 60_000),
            "x" * 100_000,
        ),
        f"{texts[4]} 😀 Write to ann@example.com or 10.0.0.1.\nReleased under the MIT License.",
    ]
    sources = ["hot", "a", "hot", "É", "hot", None]
    turns = [
        ("user", "Hi </s>"),
        ("assistant", "<|end|> \\ 😀"),
        (None, None),
        ("assistant", ""),
    ]
    return {
        "documents": [
            (i - 3, text, None, sources[i % 6], None) for i, text in enumerate(texts)
        ],
        "labels": [
            *((i - 3, int(i % 5 > 0)) for i in range(100)),
            (100, None),
            (101, 7),
            (999, 1),
        ],
        "benchmark": [
            (10, question),
            (10, question),
            (9, question),
            (3, "Two, words!"),
            (4, None),
            (5, "?!"),
        ],
        "pages": [
            (1, None, None),
            (2, "u", ""),
            (3, "u", "<p>same"),
            (4, "u", "<p>same"),
            (5, "u", "<nav>menu"),
        ],
        "conversations": [
            *((1, 1000 * i, *turn) for i, turn in enumerate(turns)),
            (2, None, "user", "?"),
        ]
        * 2,
    }


def _write(output_dir, tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
            for row in tables.get(name, [])
        ]
        arrow_schema = pa.schema(
            schema | dict.fromkeys(CONFLICTING_COLUMN_NAMES, _TEXT)
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return _write(tmp_path_factory.mktemp("odd_corpus"), _make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize over the generated, edge-case and empty corpora. Edge cases use the large-data query plans."""
    if request.param == "odd_corpus":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)
