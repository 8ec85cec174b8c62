"""Small synthetic input tables with many ties, missing values, skewed keys and malformed strings."""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from specloom.schema import MEASURES, SHEET_HEADERS

START = datetime(2025, 6, 23, 22, tzinfo=UTC)

NAMES = [
    *["Quorvane-3"] * 8,
    *["Llama-3", " LLAMA-3\n", "llama-30", "Llama-3.1", "Llama-٣", "CodeLlama-3"],
    *[
        "Marrowen-2",
        "marrowen-2\xa0",
        "Éclarne-7",
        "Quorvane 3",
        "3",
        "a b",
        "研",
        "🦉",
    ],
    *[None, "", "\u3000", "NA", 'say "hi", \\ twice'],
]
PROVIDERS = [
    *["Tessaquine Labs"] * 6,
    *[
        "tessaquine labs",
        "\tTessaquine Labs ",
        "Meta",
        "Meta Mistral",
        "Metaquillon",
        "COHERE",
        "Deepseek",
    ],
    *[
        " OpenAI\xa0",
        "aws",
        "Google DeepMind",
        "Brindlewock AI",
        "Ørvanne",
        "\uffe5",
        "🦉",
        "",
        " ",
        None,
    ],
]
REPOS = [
    *["tessaquine-labs/Quorvane-3-base"] * 5,
    *[
        "brindlewock-ai/Marrowen-2-base",
        "meta-llama/Llama-3-8b",
        "meta-llama/CodeLlama-30b",
        "Meta-Llama/llama-3",
    ],
    *[
        "meta-llama/llama-30-llama-3",
        "Cohere/Quorvane-3",
        "CohereLabs/marrowen-2",
        "deepseek-ai/Éclarne-7",
    ],
    *[
        "ørvanne/ÉCLARNE-7",
        "mistralai/Llama-3",
        "no-slash",
        "研究所/🦉.v1",
        "\uffe5/a-b",
        "/",
    ],
]
DIRTY_REPOS = [
    *REPOS,
    None,
    "",
    " ",
    "\t",
    "\u3000brindlewock-ai/Marrowen-2-base\n",
    " meta-llama/Llama-3-8b",
]
COUNTS = [None, 0, 0, 5, 5, 5, 1200, 70_000, -1, 2**53 + 1]
CONTEXT_WINDOWS = [
    None,
    0,
    -1,
    1,
    4095,
    4096,
    8192,
    200_000,
    200_000,
    200_000,
    262_144,
    2**31,
]
NUMBER_CELLS = [
    *[
        "12",
        "12",
        "7",
        " 12 ",
        "+3",
        "-0",
        "12.0",
        "1e3",
        "1.5",
        ".5",
        "5.",
        "15E-1",
        "120e-1",
        "0e9",
        "9007199254740993",
    ],
    *[
        "",
        " ",
        "NA",
        '"N/A"',
        " NA",
        "inf",
        "-Infinity",
        "nan",
        '"1,000"',
        "1d",
        "0x1F",
        "１２",
        "1e",
        ".",
        "1e30",
    ],
]
PARAMETERS = [
    None,
    None,
    None,
    "",
    "abc",
    "0",
    "-1",
    "007",
    " 3\t",
    "+4096",
    "200000",
    "1e5",
    "5000",
    "9" * 25,
    "-" + "9" * 25,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "model_rows": [_random_observation(rng, 2 * index) for index in range(160)],
        "archive_rows": [
            {
                **_random_observation(rng, 3 * index),
                **_random_metrics(rng, rng.choice(DIRTY_REPOS)),
            }
            for index in range(160)
        ],
        "search_hits": [
            {
                "kaggle_row_id": row_id,
                "fetched_at": _random_timestamp(rng),
                "hits": rng.choice([None, _random_hits(rng), _random_hits(rng)]),
            }
            for row_id in rng.sample(range(0, 340, 2), 150)
        ],
        "sheet_lines": _random_sheet_lines(rng),
        "search_responses": _with_duplicates(
            rng, [_random_search_response(rng, index) for index in range(60)]
        ),
        "hub_catalog": _random_catalog(rng),
        "repo_responses": _with_duplicates(
            rng, [_random_repo_response(rng, index) for index in range(200)]
        ),
        "metrics_cache": [
            {
                **_random_metrics(rng, repo),
                "hf_status": rng.choice(["ok", "ok", "ok", "OK", "http_404"]),
            }
            for repo in [*rng.sample(sorted(set(REPOS)), 8), "gone/away"]
        ],
        "keyed_files": _random_keyed_files(rng),
        "link_reviews": [
            {
                "review_id": index,
                "kaggle_row_id": 2 * rng.randrange(60),
                "hf_repo_id": rng.choice(REPOS[:7]),
                "is_match": rng.choice([True, False, None]),
            }
            for index in range(200)
        ],
        "api_requests": [_random_request(rng, index) for index in range(160)],
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a 30-minute boundary plus 0 or 1 microseconds, so that many gaps equal or just exceed a threshold."""
    return START + timedelta(
        minutes=30 * rng.randrange(10), microseconds=rng.choice([0, 0, 1])
    )


def _random_observation(rng: Random, row_id: int) -> dict:
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -0.25,
        *[1.5, 2.0, 2.75, 61.3, 80.0, 3000.0] * 3,
    ]
    measures = {
        name: rng.choice(doubles if dtype == "double" else [None, 0, 1, 1, 3])
        for name, dtype in MEASURES.items()
    }
    if rng.random() < 0.15:
        measures = dict.fromkeys(MEASURES) | {
            "latency_sec": rng.choice([None, math.nan])
        }
    return {
        "kaggle_row_id": row_id,
        "model_name": rng.choice(NAMES),
        "provider": rng.choice(PROVIDERS),
        **measures,
        "context_window": rng.choice(CONTEXT_WINDOWS),
        "observed_at": _random_timestamp(rng) if rng.random() < 0.9 else None,
    }


def _random_metrics(rng: Random, repo: str | None) -> dict:
    counts = {name: rng.choice(COUNTS[:-1]) for name in ("hf_likes", "hf_downloads")}
    status = rng.choice(["ok", "OK", None])
    return {
        "hf_repo_id": repo,
        "hf_status": status,
        **counts,
        "hf_downloads_all_time": rng.choice(COUNTS),
    }


def _random_hits(rng: Random) -> list[dict]:
    return [
        {
            "id": rng.choice(DIRTY_REPOS),
            **{
                name: rng.choice(COUNTS[:6])
                for name in ("likes", "downloads", "downloadsAllTime")
            },
        }
        for _ in range(rng.randrange(9))
    ]


def _random_malformed_hits(rng: Random) -> list:
    invalid_hits = [
        None,
        7,
        [],
        '{"id": "text/not-object"}',
        {},
        {"id": 5, "likes": "5", "downloads": 5.0},
        {"id": {"id": "x"}},
    ]
    hits = [*_random_hits(rng), *rng.sample(invalid_hits, 2)] * rng.choice(
        [1, 1, 1, 12]
    )
    rng.shuffle(hits)
    return hits


def _maybe_corrupt_json(rng: Random, document) -> str | None:
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    corrupted_variants = [
        None,
        "",
        "null",
        text[:-1],
        text + " x",
        text + text,
        text + "]",
        text.replace('"', "'"),
        json.dumps(text),
    ]
    return (
        rng.choice(corrupted_variants)
        if rng.random() < 0.3
        else rng.choice(["", " \n"]) + text
    )


def _random_search_response(rng: Random, index: int) -> dict:
    queries = [
        "llama-3",
        "LLAMA-3",
        "Quorvane-3 Tessaquine Labs",
        "labs\u3000quorvane-3 LABS",
        "Quorvane-3 COHERE",
        "",
        " ",
        "3",
        "研",
    ]
    return {
        "response_id": index,
        "search_text": rng.choice(queries),
        "fetched_at": _random_timestamp(rng),
        "status_code": rng.choice([200, 200, 200, 500]),
        "body": _maybe_corrupt_json(
            rng,
            (
                _random_malformed_hits(rng)
                if rng.random() < 0.9
                else {"id": "object/not-array"}
            ),
        ),
    }


def _random_repo_response(rng: Random, index: int) -> dict:
    values = [*COUNTS, 5, 5, 5, "5", 5.0, 2**63, True, {"downloads": 1}]
    body = {
        name: rng.choice(values)
        for name in ("likes", "downloads", "downloadsAllTime")
        if rng.random() < 0.9
    }
    fetched_at = _random_timestamp(rng)
    return {
        "response_id": index,
        "hf_repo_id": rng.choice(
            [*REPOS[:-3], "copier01/Llama-3-Quorvane-3", " no-slash"]
        ),
        "fetched_at": fetched_at,
        "landed_at": fetched_at
        + timedelta(hours=rng.choice([0, 24]), microseconds=rng.choice([0, 1])),
        "status_code": rng.choice([200, 200, 200, 200, 404, 429, 429]),
        "body": _maybe_corrupt_json(
            rng,
            (
                {"card": {"likes": 99, "text": 'a "quoted" \\'}, **body}
                if rng.random() < 0.95
                else [body]
            ),
        ),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rng.sample([*rows, *rng.choices(rows, k=20)], len(rows) + 20)


def _random_catalog(rng: Random) -> list[dict]:
    similar_repos = [
        f"{owner}{index:02}/Llama-3-Quorvane-3"
        for index in range(35)
        for owner in ("copier", "meta-llama/")
    ]
    repo_ids = sorted({*REPOS, *similar_repos})
    return [
        {
            "id": repo,
            **{
                name: rng.choice(COUNTS)
                for name in ("likes", "downloads", "downloads_all_time")
            },
            "moved_to": rng.choice(
                [None, None, None, repo, "gone/away", *rng.choices(repo_ids, k=6)]
            ),
        }
        for repo in repo_ids
    ]


def _random_sheet_lines(rng: Random) -> list[dict]:
    default_header = list(SHEET_HEADERS)
    headers = {
        "b.csv": default_header,
        "B.csv": ['\ufeff"Model"', " Provider\xa0", *default_header[2:], "Remark"],
        "é.csv": [
            "Model",
            "Provider",
            "context window",
            "Price Rating",
            "Price Rating",
        ],
        "🦉.csv": default_header[::-1],
        "\uffe5.csv": ["Model"],
        "broken.csv": ['"Model', *default_header[1:]],
        "blank.csv": ["\ufeff"],
    }
    lines = [
        {
            "file_name": "only_header.csv",
            "line_no": 1,
            "line_text": ",".join(default_header),
        }
    ]
    for file_name, header in headers.items():
        texts = [
            ",".join(header),
            *[
                _random_sheet_line(rng, header)
                for _ in range(60 if file_name == "b.csv" else 12)
            ],
        ]
        lines += [
            {"file_name": file_name, "line_no": 5 + 2 * n, "line_text": text}
            for n, text in enumerate(texts)
        ]
    return rng.sample(lines, len(lines))


def _random_sheet_line(rng: Random, header: list[str]) -> str:
    def random_cell(column: str) -> str:
        if "Model" not in column and "Provider" not in column:
            return rng.choice(NUMBER_CELLS)
        text = (rng.choice(NAMES if "Model" in column else PROVIDERS) or "").replace(
            "\n", ""
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.3
            else text
        )

    cells = [random_cell(column) for column in header]
    malformed_rows = [
        [],
        [" "],
        cells[:2],
        [*cells, ""],
        ['a"b', *cells[1:]],
        ['"a" ', *cells[1:]],
        [*cells[:-1], '"open'],
    ]
    return ",".join(rng.choice(malformed_rows) if rng.random() < 0.3 else cells)


def _random_keyed_files(rng: Random) -> list[dict]:
    def random_value(kind: str, key: str):
        if rng.random() < 0.15:
            return rng.choice([None, 3, [], "{}"])
        if kind == "metrics":
            return _random_metrics(rng, key) | rng.choice(
                [{}, {"hf_status": 200, "hf_likes": "7"}]
            )
        candidates = rng.choice([[], None, "[]", _random_malformed_hits(rng)[:5]])
        return {
            "kaggle_row_id": rng.choice([1, "1"]),
            "model_name": rng.choice([*NAMES, 4]),
            "candidates": candidates,
        }

    files = []
    for index in range(30):
        kind = rng.choice(["metrics", "metrics", "candidates", "candidates", "Metrics"])
        keys = rng.choices([*REPOS, "", "007", "~"], k=rng.randrange(6))
        text = (
            "{"
            + ",\n".join(
                f"{json.dumps(key)}: {json.dumps(random_value(kind, key))}"
                for key in keys
            )
            + "}"
        )
        text = (
            rng.choice([text[:-1], f"[{text}]", text + "}", ""])
            if rng.random() < 0.25
            else text
        )
        files.append(
            {
                "file_name": f"{rng.choice('aZé')}{index}.json",
                "file_kind": kind,
                "file_text": text,
            }
        )
    return files


def _random_request(rng: Random, index: int) -> dict:
    return {
        "request_id": index,
        "requested_at": START,
        "endpoint": rng.choice(
            ["models", "models", "models", "repos", "repo", "Models"]
        ),
        "provider": rng.choice([None, None, None, "Unknown", *PROVIDERS]),
        **{
            name: rng.choice(PARAMETERS)
            for name in ("min_context_window", "max_context_window", "row_limit")
        },
        "hf_repo_id": rng.choice([*DIRTY_REPOS, "unknown/repo"]),
    }
