"""Small versions of the standard tables, dominated by edge cases: nulls, duplicates, ties and corrupt files.

All data here, including the corrupted text and files, is synthetic.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np

from overpaint.schemas import CATALOG
from tests.brute_force import encode_png

STYLES = [
    "Pop_Art",
    "Pop Art",
    "pop_art",
    "Écume",
    "Écume",
    "\U0001f3a8",
    "Ａ",
    "",
    "A_b",
    "A-b",
]
ARTISTS = [
    "ann lee",
    " ann  lee ",
    "\tann lee",
    "ann\u00a0lee",
    "ann\x0blee",
    "bo_b",
    "Bo",
    "",
    "null",
    None,
]
GENRES = [
    "['Ice Fair', 'Dada']",
    '["Weaver\'s Bench"]',
    "[]",
    "[  'two  ']",
    "[' ']",
    "['tail \n']",
    "a_b",
    "",
    None,
]
DESCRIPTIONS = [
    'say "so", twice',
    "back\\slash\\",
    " padded ",
    "#hash",
    '"',
    '""',
    "{x} %s",
    "\\N",
    "",
    None,
]
LINE_BREAKS = ["two\nlines", "dos\r\nlines", "lone\rreturn", "\n"]
IMAGE_DIMENSIONS = [200, 10_000, 640, 640, 640, 641, 641, 199, 10_001, -1, None]
SUBSETS = [
    "train",
    "train",
    "train",
    "test",
    "uncertain artist",
    "uncertain artist ",
    "",
    None,
]
INTEGER_FIELDS = [
    "+300",
    "0300",
    "-0",
    " 300",
    "300 ",
    "3e2",
    "300.0",
    "1,200",
    "2147483647",
    "2147483648",
    "٣٠٠",
    "-",
]
PATHS = [
    "a/b.csv",
    "A/b.csv",
    "a",
    "a/b.csv/c",
    "../up.csv",
    "_x/.y",
    "a//b.csv",
    "é: *.csv.gz",
    "%41",
    "n" * 300,
]
IMAGE_SHAPES = [
    (16, 16),
    (16, 16),
    (1, 1),
    (1, 37),
    (45, 2),
    (12, 20),
    (33, 17),
    (24, 24),
]
MALFORMED_IMAGES = [
    None,
    {"height": 2, "width": 2, "channels": 3, "data": None},
    {"height": None, "width": 2, "channels": 3, "data": bytes(12)},
    {"height": 2, "width": 2, "channels": 3, "data": bytes(11)},
    {"height": 2, "width": 2, "channels": 2, "data": bytes(8)},
    {"height": 0, "width": 2, "channels": 3, "data": b""},
    {"height": -2, "width": -2, "channels": 1, "data": bytes(4)},
    {"height": 2**31 - 1, "width": 2**31 - 1, "channels": 4, "data": bytes(4)},
]


def build_tables(seed=7):
    """Generate rows for every standard table except the model weights."""
    rng = random.Random(seed)
    artworks = [_make_artwork(rng, DESCRIPTIONS + LINE_BREAKS) for _ in range(700)] + [
        {}
    ]
    works = [_make_released_work(rng, i) for i in range(90)]
    pairs = [_make_pair(rng, i, works) for i in range(150)]
    filenames = sorted({work["filename"] for work in works})
    tables = {
        "artworks": artworks,
        "scored_examples": [_make_scored_example(rng, i, pairs) for i in range(120)],
        "run_metrics": [
            entry for run_id in range(30) for entry in _make_run_log(rng, run_id)
        ],
        "uploads": [
            _make_upload(rng, i, content)
            for i, (content, _) in enumerate(make_upload_files())
        ],
        "chunk_writes": [_write(rng, i) for i in range(80)],
        "context_requests": [_make_request(rng, i) for i in range(40)],
    }
    for rows in tables.values():
        rows.extend([rows[0]] * (len(rows) // 2) + rows[::7])
        rng.shuffle(rows)
    texts = [
        None,
        "",
        "   ",
        "...",
        "Salt  Harbour",
        " salt harbour ",
        "harbour " * 5000 + "salt",
        "harbour " * 5000,
    ]
    return tables | {
        "catalog_files": [_make_delivery(rng, i, artworks) for i in range(45)],
        "released_works": works,
        "artwork_images": [
            {"path": name, "image": picture(rng)}
            for name in [*filenames[3:], "unlisted.jpg"]
        ],
        "training_pairs": pairs,
        "label_maps": _make_vocabularies(),
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    }


def _make_numpy_rng(rng):
    return np.random.default_rng(rng.getrandbits(32))


def _make_timestamp(rng):
    midnight = datetime(2025, 3, 1, tzinfo=UTC)
    return rng.choice(
        [midnight, midnight - timedelta(microseconds=1), midnight + timedelta(hours=13)]
    )


def _make_artwork(rng, descriptions):
    filename = f"{rng.choice(STYLES)}/{rng.randrange(3)}.jpg"
    return {
        "filename": rng.choice([filename] * 8 + ["loose.jpg", "", None]),
        "artist": rng.choice(ARTISTS),
        "genre": rng.choice(GENRES),
        "description": rng.choice(descriptions),
        "phash": rng.choice(
            [f"h{rng.randrange(400)}"] * 10 + ["blank"] * 5 + ["", None]
        ),
        "width": rng.choice(IMAGE_DIMENSIONS),
        "height": rng.choice(IMAGE_DIMENSIONS),
        "genre_count": rng.choice([0, 1, 2, None]),
        "subset": rng.choice(SUBSETS),
    }


def _make_delivery(rng, delivery_id, artworks):
    columns = CATALOG.names
    header = rng.choice(
        [columns] * 3
        + [
            columns[::-1],
            columns[:6],
            [*columns, "note", "", "width"],
            ["File,name", *columns[1:]],
        ]
    )
    buffer = io.StringIO()
    newline = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=newline,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.randrange(40)):
        record = (
            rng.choice(artworks)
            if rng.random() < 0.3
            else _make_artwork(rng, DESCRIPTIONS)
        )
        fields = [record.get(name) for name in columns]
        if rng.random() < 0.2:
            fields[rng.randrange(5, 8)] = rng.choice(INTEGER_FIELDS)
        if not any("\n" in str(field) or "\r" in str(field) for field in fields):
            writer.writerow(
                rng.choice([fields] * 8 + [fields[:4], [*fields, ""], [""]])
            )
        buffer.write(rng.choice([""] * 12 + [newline, "  " + newline, "\t" + newline]))
    csv_text = buffer.getvalue()
    content = rng.choice(
        [csv_text] * 5
        + ["\ufeff" + csv_text, csv_text.rstrip("\r\n"), newline + csv_text, "", None]
    )
    path = rng.choice(PATHS) if delivery_id else "never sent.csv"
    return {
        "delivery_id": delivery_id,
        "path": path,
        "delivered_at": _make_timestamp(rng),
        "content": content if delivery_id else None,
    }


def _make_released_work(rng, index):
    return {
        "filename": f"Ré +%/{rng.randrange(60) if index % 3 else 59}.jpg",
        "style": rng.choice(STYLES[:4]),
        "artist": rng.choice(ARTISTS),
        "primary_genre": rng.choice(["a_b", "a b", "a-b", " Dada", "", None]),
        "description": rng.choice(DESCRIPTIONS + LINE_BREAKS),
        "phash": f"r{index}" if index else None,
        "width": 300,
        "height": 300,
        "style_idx": rng.choice([0, 1, 26]),
        "artist_idx": rng.choice([-1, 0, 63]),
        "genre_idx": rng.choice([0, 1]),
        "split": rng.choice(["train", "train", "val", "test", "Train", ""]),
    }


def picture(rng):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_IMAGES)
    (height, width), channels = rng.choice(IMAGE_SHAPES), rng.choice([1, 3, 3, 4])
    pixel_values = rng.choice([range(256)] * 3 + [[0], [255], [127, 128]])
    data = bytes(rng.choices(pixel_values, k=height * width * channels))
    return {"height": height, "width": width, "channels": channels, "data": data}


def _make_pair(rng, index, works):
    pair = {
        "id": index * rng.choice([1, -1, 2**55 + 1]),
        "split": rng.choice(["train"] * 3 + ["val", "test", "holdout"]),
        "filename": f"{index % 140}.jpg",
        "mask": f"{index}.png",
        "alpha": rng.choice(
            [0.0, 0.0499, 0.15, 0.35, 0.55, 0.6, 0.8499, 0.85, 0.95, 1.0]
        ),
        "composite": picture(rng),
        "mask_image": picture(rng),
        "features": (
            None
            if rng.random() < 0.1
            else _make_numpy_rng(rng).normal(size=32).tolist()
        ),
    }
    for layer in ["top"] if rng.random() < 0.25 else ["top", "hidden"]:
        work = rng.choice(works)
        pair[f"{layer}_source"] = rng.choice([work["filename"]] * 9 + ["withdrawn.jpg"])
        pair |= {
            f"{layer}_{task}_idx": work[f"{task}_idx"]
            for task in ("style", "artist", "genre")
        }
        if rng.random() < 0.3:
            pair[f"{layer}_genre_idx"] = 5 if layer == "top" else None
    return pair


def _make_scored_example(rng, score_id, pairs):
    def sample_logits(count):
        return rng.choices(
            rng.choice([[0.0, -0.0], [-1000.0, 1000.0, 0.5], [-2.5, -1.0, 0.25, 3.0]]),
            k=count,
        )

    run_name = rng.choice(["a", "a", "no controls", ""])
    return {
        "score_id": score_id,
        "run_name": run_name,
        "epoch": 1,
        "split": rng.choice(["train", "val", "test", "test", "other"]),
        "batch_id": rng.randrange(2),
        "pair_id": rng.choice(
            [rng.choice(pairs)["id"]] * 4 + [pairs[1]["id"]] * 2 + [10**9]
        ),
        "scored_at": _make_timestamp(rng),
        "style_logits": sample_logits(27),
        "artist_logits": sample_logits(64),
        "genre_logits": sample_logits(27),
        "hidden_logit": rng.choice(
            [
                0.0,
                -0.0,
                1e-30,
                -1e-30,
                1.0,
                1.0000001,
                -1.0,
                -1.0000001,
                1000.0,
                -1000.0,
            ]
        ),
        "heatmap_logits": sample_logits(256),
        "style_target": rng.randrange(3),
        "artist_target": -1 if run_name == "" else rng.randrange(-1, 2),
        "genre_target": rng.choice([0, 26]),
        "hidden_target": 1 if run_name == "no controls" else rng.randrange(2),
        "heatmap_target": rng.choices(rng.choice([[0.0], [1.0], [0.0, 1.0]]), k=256),
        "mix_lambda": rng.choice([0.0, 0.25, 1.0]),
        "partner_id": rng.choice([score_id, rng.randrange(6), rng.randrange(130)]),
    }


def _make_run_log(rng, run_id):
    def make_entry(epoch, metric, value):
        study_id = rng.choice([run_id % 5 or None] * 20 + [9])
        row = {"run_id": run_id, "study_id": study_id, "epoch": epoch, "metric": metric}
        return row | {"metric_value": value, "logged_at": _make_timestamp(rng)}

    loss_values = (
        [math.nan, math.inf]
        if run_id % 5 == 4
        else [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, math.nan, math.inf]
    )
    epochs = rng.choices(range(1, 30), k=rng.choice([0, 3, 9, 40]))
    param_names = rng.choices(
        ["param_lr", "param_dropout", "param_w_hidden", "Val_total"], k=6
    )
    loss_entries = [
        make_entry(epoch, "val_total", rng.choice(loss_values) - epoch // 12)
        for epoch in epochs
    ]
    return loss_entries + [
        make_entry(0, name, rng.choice([0.1, 0.2, math.nan])) for name in param_names
    ]


def make_upload_files():
    """Return (file content, expected RGB array) pairs. The array is None if the file is not a valid image."""
    rng = np.random.default_rng(3)
    files = []
    for height, width in [(1, 1), (7, 3), (16, 16), (11, 29)]:
        samples = rng.integers(0, 256, (height, width, 4), np.uint8)
        palette = rng.integers(0, 256, (5, 3), np.uint8)
        files += [
            (encode_png(samples[..., :1], 0), samples[..., [0, 0, 0]]),
            (encode_png(samples[..., :3], 2), samples[..., :3]),
            (
                encode_png(samples[..., :1] % 5, 3, palette),
                palette[samples[..., 0] % 5],
            ),
            (encode_png(samples[..., :2], 4), samples[..., [0, 0, 0]]),
            (encode_png(samples, 6), samples[..., :3]),
        ]
    valid_png = files[-1][0]
    bad_palette_index_png = encode_png(np.full((2, 2, 1), 9, np.uint8), 3, palette)
    invalid_files = [
        None,
        b"",
        b"not a picture",
        valid_png[:8],
        valid_png[:60],
        valid_png[:-12],
        valid_png[:-1],
        bad_palette_index_png,
    ]
    return (
        files
        + files[:2]
        + [
            (content, None)
            for content in [*invalid_files, valid_png[:70] + b"??" + valid_png[72:]]
        ]
    )


def _make_upload(rng, request_id, content):
    return {
        "request_id": request_id,
        "received_at": _make_timestamp(rng),
        "file_name": rng.choice(["a.txt", None]),
        "content": content,
    }


def _make_embedding(rng):
    """Return a vector from a small set of directions and scales to force cosine similarity ties, or an invalid one."""
    vector = (
        np.random.default_rng(rng.randrange(9)).integers(-3, 4, 384)
        * rng.choice([1, 3, 2.0**-80])
    ).tolist()
    invalid_vectors = [
        [value, *vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.choice(
        [vector] * 25
        + invalid_vectors
        + [None, [], vector[1:], [*vector, 1.0], [0.0, -0.0] * 192]
    )


def _write(rng, write_id):
    labels = {
        name: rng.choice(["Pop Art", "ann lee", "", None])
        for name in ("artist", "style", "genre")
    }
    return {
        "write_id": write_id,
        "chunk_id": f"{rng.choice(['style', 'artist', 'genre', 'Style', *STYLES[5:7]])}-{rng.randrange(3)}",
        "written_at": _make_timestamp(rng),
        "text": rng.choice(DESCRIPTIONS + LINE_BREAKS),
        "metadata": rng.choice(
            [labels | {"kind": rng.choice(["style", "artist", "genre", "note", None])}]
            * 5
            + [None]
        ),
        "embedding": _make_embedding(rng),
    }


def _make_request(rng, request_id):
    labels = {
        name: rng.choice(
            ["Pop Art", "unknown", "Unknown", " ", "{context} %s", "", None]
        )
        for name in ("style", "artist", "genre")
    }
    return labels | {
        "request_id": request_id,
        "asked_at": _make_timestamp(rng),
        "has_hidden": rng.random() < 0.5,
        "confidence": rng.choice([0.0, 0.0625, 0.1875, 0.99999, 1.0]),
        "embedding": _make_embedding(rng),
    }


def _make_vocabularies():
    labels = {
        "style": ["Pop_Art", "Écume", "", "Pop_Art", "Gone"],
        "artist": ["ann lee", "bo_b", "", "never painted", "ann lee"],
        "genre": ["", "a_b", "Ice Fair"],
    }
    return [
        {"task": task, "idx": idx, "label": label}
        for task in labels
        for idx, label in enumerate(labels[task])
    ]
