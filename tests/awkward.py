"""Edge-case test dataset. All data, including the malformed files, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.builders import batch, posting, sighting

RUNS = [
    "20251001_000000",
    "20251015_235959",
    "20251030_120000",
    "20260129_080000",
    "20260130_080000",
    "20260131_230000",
    "20260201_000000",
    "20260215_080000",
    "20260330_080000",
]
PHRASES = [
    "data analyst",
    "data_analyst",
    "c dev",
    "c++ dev",
    "ci/cd: 100%",
    "Énergie",
    "",
]
SKILLS = [
    "sql",
    "python",
    "c",
    "c++",
    ".net",
    "power bi",
    "r",
    "excel",
    "ci/cd",
    "++",
    "unused",
]
TOOLS = [
    *(
        "SQL",
        "sql",
        " SQL ",
        "Python",
        "Python",
        "Excel",
        "T-SQL",
        "my_sql",
        "MySQL",
        "ＳＱＬ",
    ),
    *(
        "Python3",
        "pyton",
        "excell",
        "C",
        "C++",
        "C++17",
        "c++ / c",
        "ASP.NET",
        "(.NET)",
        "R&D",
    ),
    *(
        "Résumé",
        "Power",
        "BI",
        "PowerBI",
        "Power BI",
        "Power  BI",
        "Power BI",
        "CI / CD",
    ),
    *("CI/CD", "表計算", "🙂", "a | b", "a", "b", "\\E", "", " ", "sql\n", None),
]
FIELD_VALUES = {
    "title": [
        "Data Analyst",
        "DATA ANALYST ",
        "data_analyst",
        "C++ Dev, Énergie",
        "",
        None,
    ],
    "title_raw": [' "Quoted" \\ ] } ', None],
    "description_html": [
        "<p>SQL</p><b>Power</b>  BI and c++.",
        "Py<b>thon</b> &amp; <script>r=1</script>\n<a\nhref='sql'>excel</a>",
        "1 < 2 and python > 3 \x0b\x0c a <> b\tc  .net 🙂 表計算",
        "\ndata analyst, data ANALYST; 100% dev " + "filler words " * 900 + "ci/cd",
        "<br>",
        "",
        None,
    ],
    "core_job_title": ["Analyst", "Developer", "", None],
    "seniority_level": ["Mid Level", "Senior Level", "", None],
    "job_category": ["Analytics", "Software", None],
    "commitment": [
        ["Full Time"],
        ["Contract", "Full Time", None],
        [None],
        ["full time"],
        [],
        None,
    ],
    "workplace_type": ["Remote", "Hybrid", "Onsite", "remote", None],
    "workplace_countries": [
        ["NL"],
        ["NL"],
        ["NL", "NL", None],
        ["nl"],
        ["BE", None],
        [],
        None,
    ],
    "workplace_cities": [["Delft", " delft", ""], ["Súd", None, "Delft"], [], None],
    "location": ["Delft", " delft", " ", None],
    "salary_min": ["40000", "900000", "0", "1d", "", None],
    "salary_max": [
        *(
            "55000",
            "55000",
            "61000.5",
            " 5.5e4 ",
            "+7E4",
            "3000",
            "999999",
            ".5",
            "0",
            "-0.0",
        ),
        *(
            "-1",
            "50k",
            "50,000",
            "NaN",
            "Infinity",
            "0x1p4",
            "55000\n",
            "\t1",
            "",
            None,
        ),
    ],
    "salary_currency": ["EUR", "EUR", "EUR", "eur", "", None],
    "posted_date_raw": [
        *(
            "2026-03-31T23:30:00-05:00",
            "2026-03-29",
            "2026-03-29T00:00:00Z",
            "2026-02-01 soon",
        ),
        *(
            "2026-01-31",
            "2025-12-01",
            "2025-11-30",
            "2025-11-29",
            "2026-04-01",
            "1970-01-01",
        ),
        *(
            "2026-02-30",
            "2026-03",
            "2026-3-1",
            " 2026-03-01",
            "0000-01-01",
            "soon",
            "",
            None,
        ),
    ],
    "visa_sponsorship": [True, False, None],
    "company_name": [
        "Acme",
        "Acme",
        "acme ",
        "Acme 1",
        "Bolt",
        "Crux",
        "Dyne",
        "",
        None,
    ],
    "company_industries": [["Food", "Food", None], ["food", ""], [], None],
    "company_size": [1, 250, None, None],
    "source": ["board", "", None],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all seven tables."""
    rng = random.Random(7)
    return {
        "raw_postings": _make_feed(rng),
        "raw_batches": _make_batches(rng),
        "raw_files": _make_files(rng),
        "result_pages": _make_pages(rng),
        "searches": _make_searches(rng),
        "skill_terms": [
            {
                "skill": skill,
                "skill_category": f"group {len(skill) % 3}",
                "term_no": 20 - index,
            }
            for index, skill in enumerate(SKILLS)
        ],
        "skill_lists": [
            {
                "list_id": 9,
                "category": "late",
                "terms": ["sql", "a | b", "\\e", "🙂", "c++ / c"],
            },
            {
                "list_id": 2,
                "category": "group 0",
                "terms": [" SQL ", None, "", "C", "c++", "c"],
            },
            {
                "list_id": 5,
                "category": "",
                "terms": ["表計算", "Résumé", "t-sql", "power", "|"],
            },
            {"list_id": 6, "category": "late", "terms": []},
            {"list_id": 7, "category": "none", "terms": None},
        ],
    }


def _make_posting(rng: random.Random) -> dict:
    job_id = rng.choice(
        [f"j{rng.randrange(150)}"] * 7 + ["hot", "hot", "HOT", "", None]
    )
    record = posting(
        job_id,
        tools=rng.choice([rng.choices(TOOLS, k=rng.randrange(9))] * 9 + [None]),
        apply_url=rng.choice([f"https://jobs.example/{rng.randrange(400)}", "", None]),
        requisition_id=rng.choice([f"{rng.randrange(90)}", "1 7", "n/a", "", None]),
        **{name: rng.choice(values) for name, values in FIELD_VALUES.items()},
    )
    null_structs = [
        name
        for name, value in record.items()
        if isinstance(value, dict) and rng.random() < 0.05
    ]
    return {**record, **dict.fromkeys(null_structs)}


def _make_postings(rng: random.Random, size: int | None) -> list | None:
    if size is None:
        return None
    return [None if rng.random() < 0.05 else _make_posting(rng) for _ in range(size)]


def _make_feed(rng: random.Random) -> list[dict]:
    rows = []
    for pos in range(500):
        row = {
            **sighting(None, rng.choice(RUNS), pos, rng.choice(PHRASES)),
            **_make_posting(rng),
        }
        rows.append(
            {
                **row,
                "arrived_at": row["arrived_at"] + timedelta(rng.choice([0, 0, 130])),
            }
        )
    return rows + rng.sample(rows, 30)


def _make_batches(rng: random.Random) -> list[dict]:
    sizes = [None, 0, 1, 3, 100, 101, 295]
    rows = [
        batch(phrase, _make_postings(rng, n), RUNS[7])
        for phrase, n in zip(PHRASES, sizes)
    ]
    rows += [
        {**batch("c dev", _make_postings(rng, 20), run), "total_results": 21}
        for run in RUNS[::4]
    ]
    return rows + rows[::3]


def _make_files(rng: random.Random) -> list[dict]:
    def make_body(size: int | None, **json_options) -> str:
        content = batch(
            rng.choice(PHRASES), _make_postings(rng, size), rng.choice(RUNS)
        )
        return json.dumps(content, **json_options)

    extra_fields = {
        "_geoloc": [{"lat": 1}, [[None]]],
        "a.b": {},
        "a": {"b": True},
        "ID": 1,
    }
    numeric_posting = {
        **posting("numeric", salary_min=1e3, salary_max=52000),
        **extra_fields,
    }
    bodies = {
        "b.json": make_body(40, indent=2, ensure_ascii=False),
        "a+b c%20é[1]: #*?.json": make_body(30),
        "B.json": "\n " + make_body(30, indent="\t") + "\r\n",
        "null list.json": make_body(None),
        "no_header.json": json.dumps({"jobs": [None, numeric_posting, {}]}),
        "blank_stamp.json": json.dumps(
            {"fetched_at": "", "jobs": [posting("unstamped")]}
        ),
        "bare.json": "{}",
        "empty.json": "",
        "spaces.json": " \n",
        "cut.json": make_body(5)[:-2],
        "twice.json": make_body(2) + make_body(2),
        "trailing.json": make_body(2) + "}",
        "list.json": f"[{make_body(2)}]",
        "quotes.json": "{'jobs': [{'id': 'quoted'}]}",
        "error.json": "<html>Try again</html>",
        "upper.JSON": make_body(3),
        "draft.json.tmp": make_body(3),
        "old/a.json": make_body(3),
        "day=1/a.json": make_body(3),
        "folder.json/a.json": make_body(3),
    }
    modified_times = [datetime(2026, 1, 31, 23, 59), datetime(2026, 2, 1)]
    return [
        {"file_path": name, "modified_at": modified_times[index % 2], "body": text}
        for index, (name, text) in enumerate(bodies.items())
    ]


def _make_pages(rng: random.Random) -> list[dict]:
    fetches = [
        {0: 40, 1: 40, 2: 7},
        {0: 3, 1: 40, 2: "late error"},
        {0: 40, 1: 0},
        {0: 39},
        {0: None},
        {0: 41, 1: 2},
        {0: 40, 2: 5},
        {1: 5},
        {0: 40},
        {0: 42, 1: ""},
        {**dict.fromkeys(range(12), 40), 12: 20},
    ]
    rows = []
    for index, fetch in enumerate(fetches):
        key = {
            "fetched_at": RUNS[index // len(PHRASES)],
            "query": PHRASES[index % len(PHRASES)],
        }
        for page, response in fetch.items():
            error, size = (
                (response, 2) if isinstance(response, str) else (None, response)
            )
            rows.append(
                {
                    **key,
                    "page": page,
                    "error_text": error,
                    "results": _make_postings(rng, size),
                }
            )
    return rows + rows[::4]


def _make_searches(rng: random.Random) -> list[dict]:
    phrases = [*PHRASES, "Analyst", "analyst ", "data", "a", "C++", "data analyst", "."]
    return [
        {
            "search_id": search_id,
            "phrase": phrase,
            "country": rng.choice(["NL", "nl", None, None]),
            "past_days": rng.choice([121, 121, 0, -1, None, None]),
            "workplace_types": rng.choice(
                [["Remote", "Hybrid", "Remote", None], [], None, None]
            ),
            "commitment_types": rng.choice(
                [["Full Time", "Contract"], [None], None, None]
            ),
            "max_pages": rng.choice([0, 1, 2, None]),
        }
        for search_id, phrase in enumerate(phrases * 3)
    ]
