"""Small edge-case tables. All texts, malformed lines and chat turns are synthetic."""

import json
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from briefsmith.sources.tables import SCHEMAS
from tests.helpers import NOON, make_arrow_table

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    "   ",
    "\t Late DELIVERY \n",
    "\u00a0overpriced\u3000\x1c",
    "pricing is a 5-star strength",
    "positivexcellent but poor poor threathreat",
    "[Category] [Context] {snippet} {topic} $1 \\1 %s 100%",
    'quotes " and \\ and \r\n and \r and \u2028 and \x00',
    "😀" * 41,
    "x" * 39 + "😀",
    "ÉTÉ Straße Книга 盒子",
    "x_Books éBooks books 9Books e-Books Electronics",
    "𝐀Books Pet_Supplies𝐀 😀Toys_and_Games",
    "a### Response:b### Response: ## Strengths, weaknesses, opportunities, THREATS </s>\n",
    "### Instruction:\nGOOD NEWS: Which strengths of Books\n\n### Response:\n",
    "### Instruction:\nother### Instruction:\nBUYER MEMO: x### response: poor",
    "ERROR: timed out",
    "A PRIMER on market trends",
    "word " * 700,
    "y" * 300,
    "\ufeff" + "z\r\n" * 300,
]
RATINGS = [None, NAN, 0.0, 0.5, 1.0, 2.0, 2.5, 3.0, 3.9, 4.0, 5.0]
LOSSES = [None, None, NAN, INFINITY, -INFINITY, 0.0, 0.5, 1.5, 2.5]
TIMESTAMPS = [
    None,
    *(datetime(2023, 12, 31, 23, 59) + timedelta(days=n) for n in (0, 1, 70, 200, 330)),
]
JSON_SCORES = [
    None,
    0,
    1,
    2.5,
    5.0,
    4e0,
    "4.5",
    "1",
    "five",
    "",
    "NaN",
    "4f",
    True,
    [5],
    {"n": 5},
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "\u00a0",
    "503",
    "null",
    '"text"',
    "{",
    '{"text": "cut',
    '[{"text": "listed"}]',
    "{'text': 'single quotes'}",
    '{"text": "trailing"} words',
    '{"text": "one"}{"text": "two"}',
    '{"text": "one"}, 5',
    '{"text": "closed"}]',
    "{}",
    '{"Text": "capital", "style": {"text": "nested", "rating": 5}}',
]


def _ids(rng, n):
    """Return `n` distinct ids in random order, with both small and very large gaps."""
    return rng.sample([*range(1, 3 * n), *(2**power for power in range(30, 62, 4))], n)


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20


def _random_review_line(rng, category):
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_LINES)
    rating_keys = {
        "Old layout": ["overall"],
        "Unscored": [],
        "100% [odd]+é": ["rating", "overall"],
    }
    record = {
        key: rng.choice(JSON_SCORES) for key in rating_keys.get(category, ["rating"])
    }
    record["body" if category == "Textless" else "text"] = rng.choice(TEXTS)
    record |= rng.choice(
        [{}, {"category": "Elsewhere", "images": [{}, None]}, {"timestamp": 2**41}]
    )
    return (
        rng.choice(["", " \t"])
        + json.dumps(record, ensure_ascii=rng.random() < 0.5)
        + " "
    )


def _random_corpus_line(rng):
    record = json.dumps({"text": rng.choice(TEXTS)}, ensure_ascii=rng.random() < 0.5)
    return record if rng.random() < 0.7 else rng.choice(EDGE_CASE_LINES)


def _random_embedding(rng):
    return [rng.choice([0.0, 0.5, 1.0]) for _ in range(3)] + [0.0] * 381


def tables():
    rng = random.Random(7)
    choice = rng.choice
    folders = [
        "Books",
        "books",
        "_drafts",
        "Old layout",
        "Unscored",
        "Textless",
        "100% [odd]+é",
    ]
    files = [
        "part-00000",
        "part-1 a+b%.txt",
        "PART-2",
        "_SUCCESS",
        ".part-0.sum",
        "old-part-0",
    ]
    sources = [
        f"{prefix}{n}.md" for prefix in ("a", "_b", ".c", "d [é]%") for n in range(6)
    ]
    return {
        "reviews": [
            (
                n,
                choice(["Books", "Books", "books", "Garden"]),
                choice([None, "", "P1", "P2", "P3"]),
            )
            + (
                choice([None, "", "U1", "U2"]),
                choice(TIMESTAMPS),
                choice(RATINGS),
                choice(RATINGS),
                None,
            )
            + (choice(TEXTS), choice([None, 0, 3]))
            for n in _ids(rng, 300)
        ]
        + [
            (-1, "Only null", "P1", "U1", NOON, 5.0),
            (0, "Old", "P1", None, NOON, NAN, 1.0, "", ""),
        ],
        "review_lines": [
            (n, folder, _random_review_line(rng, folder))
            for n, folder in zip(_ids(rng, 420), folders * 60)
        ]
        + [(0, "Empty objects", "{}"), (-1, "Junk", "503")],
        "examples": [
            (n, choice(["train", "train", "val"]), choice(TEXTS)) for n in _ids(rng, 90)
        ]
        + [(0, "test", "only one")],
        "corpus_lines": [
            (
                n,
                choice(["train.jsonl", "train.jsonl", "val.jsonl"]),
                choice(files),
                _random_corpus_line(rng),
            )
            for n in _ids(rng, 400)
        ]
        + [(0, "test.jsonl", "leftover", "{}")],
        "knowledge_files": list(zip(sources, TEXTS)),
        "knowledge_uploads": _add_duplicates(
            rng,
            [
                (n, choice(sources[8:]), choice(TIMESTAMPS[1:3]), choice(TEXTS))
                for n in _ids(rng, 60)
            ],
        ),
        "passages": [
            (
                n,
                choice(sources),
                0,
                choice(["same", "same", " ", "😀", f"chunk {n}"]),
                _random_embedding(rng),
            )
            for n in _ids(rng, 70)
        ],
        "questions": _add_duplicates(
            rng,
            [
                (n, NOON, choice(TEXTS), choice([None, _random_embedding(rng)]))
                for n in _ids(rng, 70)
            ],
        ),
        "model_outputs": _add_duplicates(
            rng,
            [
                (
                    n,
                    rng.randrange(60),
                    choice(["base", "tuned", "Base"]),
                    NOON,
                    choice(TEXTS),
                )
                for n in _ids(rng, 250)
            ],
        ),
        "trainer_log": _add_duplicates(
            rng,
            [
                (n, choice([1, 1, n % 40]), NOON, rng.randrange(300), choice(LOSSES))
                + (
                    choice([None, choice(LOSSES)]),
                    None,
                    choice([None] * 8 + [60.0, NAN]),
                )
                for n in _ids(rng, 300)
            ],
        ),
        "knowledge_vectors": [
            (n, choice(sources), choice([0, 0, 1, 9]), _random_embedding(rng))
            for n in _ids(rng, 50)
        ],
        "judged_questions": [
            (
                n,
                choice(TEXTS),
                choice([None, [], [None], rng.choices(sources, k=9), sources[:12]]),
            )
            + (choice([None, _random_embedding(rng), _random_embedding(rng)]),)
            for n in _ids(rng, 60)
        ],
    }


def write(output_dir: Path, rows_by_table, catalog_dir: Path) -> str:
    """Write all tables (empty unless given rows), copying templates and phrases from `catalog_dir`."""
    for name in SCHEMAS:
        if name in ("templates", "phrases"):
            shutil.copyfile(
                catalog_dir / f"{name}.parquet", output_dir / f"{name}.parquet"
            )
        else:
            pq.write_table(
                make_arrow_table(name, rows_by_table.get(name, [])),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)
