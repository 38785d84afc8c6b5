"""Small test catalogues. All names, text and malformed JSON in them are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

OLD = datetime(2024, 1, 1)
MARK = datetime(2024, 2, 1)
NEW = datetime(2024, 3, 1)
STOP_WORDS = [(word, "en") for word in ("a", "and", "of", "the")] + [
    ("и", "ru"),
    ("в", "ru"),
]


def _uuid(table_id: int, number: int) -> str:
    return f"{table_id:08d}-0000-4000-8000-{number:012d}"


def film(number: int) -> str:
    return _uuid(1, number)


def person(number: int) -> str:
    return _uuid(2, number)


def genre(number: int) -> str:
    return _uuid(3, number)


def edit(
    edit_id: int,
    table: str,
    row_id: str,
    name: str | None = None,
    rating: float | None = None,
    modified: datetime | None = NEW + timedelta(days=1),
    deleted: bool = False,
    seconds: float = 0,
) -> tuple:
    """Build a ``catalog_edits`` row committed ``seconds`` after ``NEW``."""
    return (
        edit_id,
        table,
        row_id,
        name,
        None,
        rating,
        modified,
        deleted,
        NEW + timedelta(seconds=seconds),
    )


# Small enough to compute every expected result by hand.
TINY_CATALOGUE = {
    "film_work": [
        (film(1), "Summer Camp", "A lake story", 7.5, OLD),
        (film(2), "Camping Trips", None, 6.0, OLD),
        (film(3), "Звёздные войны", "N/A", 8.6, NEW),
        (film(4), "Unrated", None, None, OLD),
        (film(5), "The Lamp", None, 5.0, MARK),
    ],
    "person": [
        (person(1), "Greg Camp", NEW),
        (person(2), "Ann Lee", OLD),
        (person(3), "Ann Lee", OLD),
        (person(4), "Иван Петров", OLD),
        (person(5), "Sam Idle", NEW),
        (person(6), "Kim Roe", OLD),
    ],
    "genre": [
        (genre(1), "Drama", "Serious stories", OLD),
        (genre(2), "Comedy", None, NEW),
        (genre(3), "Sci-Fi", "Научная фантастика", MARK),
    ],
    "person_film_work": [
        (film(1), person(1), "actor"),
        (film(1), person(1), "actor"),
        (film(1), person(2), "actor"),
        (film(1), person(3), "actor"),
        (film(1), person(2), "writer"),
        (film(2), person(2), "director"),
        (film(2), person(4), "actor"),
        (film(4), person(4), "actor"),
        (film(5), person(6), "producer"),
    ],
    "genre_film_work": [
        (film(f), genre(g)) for f, g in [(1, 1), (1, 3), (2, 1), (2, 2), (5, 3)]
    ],
    "stop_words": STOP_WORDS,
}

_WORDS = (
    "camp camps camping cmap lamp lake story stories the of and ponies relational vemb's o’neil 3.14 sci-fi "
    "войны война фильмов звёздные и в ab ba abc unit_9 😀 cafe\u0301 𝐱𝐲𝐳 N/A"
).split()
_NAMES = [
    "Ann Lee",
    "ANN  lee",
    "Ann Lea",
    "Nan Lee",
    "Ann Le",
    "Greg Camp",
    "Иван Петров",
    "Иван Петрво",
    "X",
    "Y",
]
_BLANKS = [None, "", " ", "N/A", " N/A\t", "...", "the of", 'say "\\n"\r\n\u00a0']
_RATINGS = [None, float("nan"), float("inf"), float("-inf"), -1.0, 11.5]
_ROLES = [None, "producer", "Actor", "writer ", "null", ""]
_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    OLD,
    MARK,
    MARK + timedelta(microseconds=1),
]


class _EdgeCaseGenerator(random.Random):
    """Samples from small value pools so that ties, duplicates, nulls and dangling IDs occur in every combination."""

    FILMS, PEOPLE, GENRES = 70, 60, 8

    def mostly(
        self, default: object, edge_cases: list, probability: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def text(self, max_words: int) -> str | None:
        words = " ".join(self.choices(_WORDS, k=self.randint(1, max_words)))
        return self.mostly(self.choice([words, words.upper(), f"  {words}\n"]), _BLANKS)

    def name(self) -> str | None:
        return self.mostly(self.choice(_NAMES), _BLANKS, 0.15)

    def rating(self) -> float | None:
        return self.mostly(self.choice([0.0, 5.5, 7.1, 10.0]), _RATINGS, 0.12)

    def modified(self) -> datetime | None:
        return self.mostly(self.choice(_TIMESTAMPS), [None], 0.3)

    def moment(self) -> datetime:
        base_time = self.choice(
            [NEW, datetime(2024, 3, 3), datetime(2024, 3, 6), datetime(2024, 3, 10, 2)]
        )
        return base_time + timedelta(
            seconds=60 * self.randint(-3, 6), microseconds=self.choice([0, 0, 0, 1])
        )

    def film_id(self) -> str:
        return film(self.mostly(self.randrange(self.FILMS + 5), [0], 0.2))

    def person_id(self) -> str:
        return self.mostly(
            person(self.randrange(self.PEOPLE + 2)), [person(0), film(1)], 0.2
        )

    def genre_id(self) -> str:
        return genre(self.randrange(self.GENRES + 1))

    def credit(self) -> tuple:
        role = self.mostly(
            self.choice(["actor", "actor", "writer", "director"]), _ROLES, 0.06
        )
        return (
            self.mostly(self.film_id(), [None], 0.03),
            self.mostly(self.person_id(), [None], 0.03),
            role,
        )

    def catalog_edit(self, edit_id: int) -> tuple:
        table = self.mostly(
            self.choice(["film_work", "person"]), ["genre", "genre", "studio"]
        )
        row_id = {"person": self.person_id, "genre": self.genre_id}.get(
            table, self.film_id
        )()
        name = self.name() if table == "person" else self.text(3)
        modified = self.choice([self.modified(), self.moment()])
        return (
            edit_id,
            table,
            row_id,
            name,
            self.text(9),
            self.rating(),
            modified,
            self.random() < 0.15,
            self.moment(),
        )

    def request(self, request_id: int) -> tuple:
        shown_ids = [
            self.mostly(self.film_id(), [None]) for _ in range(self.randint(1, 6))
        ]
        opened_id = self.mostly(self.choice(shown_ids), [None, film(3)], 0.3)
        query_text = self.mostly(
            self.text(2), ["cmaping", "zzz", "lkae", "войын", "unloaded"], 0.2
        )
        return (
            request_id,
            self.moment(),
            query_text,
            self.mostly(shown_ids, [None, []]),
            opened_id,
        )

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    def raw_object(self, fields: dict) -> dict:
        fuzz_values = [
            None,
            True,
            7,
            -0.5,
            18.0,
            10**45,
            "7.5",
            "7,5",
            "16",
            " 16",
            "16\n",
            "",
            '=\\"',
            [],
            ["x"],
            {},
            {"id": 1},
        ]
        fuzzed = {
            name: self.mostly(value, fuzz_values, 0.025)
            for name, value in fields.items()
            if self.random() > 0.01
        }
        return self.mostly(
            fuzzed, [{**fuzzed, "born": None}, {"Title": {"en": 1}, **fuzzed}], 0.03
        )

    def raw_id(self) -> str:
        canonical = f"abcdef00-0000-4000-8000-{self.randrange(40):012d}"
        variants = [
            canonical.upper(),
            canonical.replace("-", ""),
            f"{{{canonical}}}",
            f"urn:uuid:{canonical}",
        ]
        return self.mostly(
            self.mostly(canonical, variants, 0.4),
            [canonical[1:], f"g{canonical[1:]}", f"{canonical}\n"],
            0.02,
        )

    def raw_line(self, line_id: int) -> tuple:
        def generate_list(factory):
            return [factory() for _ in range(self.randint(0, 2))]

        def make_item_factory(name_field: str):
            return lambda: self.mostly(
                self.raw_object({"id": self.raw_id(), name_field: "Ёж"}),
                [None, "{}", [{}]],
                0.02,
            )

        def generate_film_item() -> dict:
            role = self.mostly(self.choice(["actor", "writer"]), _ROLES)
            return self.raw_object(
                {
                    "uuid": self.raw_id(),
                    "title": self.text(2),
                    "role": role,
                    "imdb_rating": 1e-7,
                }
            )

        entity = self.choice(["movies", "movies", "persons", "genres"])
        fields = {"id": self.raw_id()}
        if entity == "movies":
            fields |= {
                "imdb_rating": self.choice([7, 7.25, "-1.5"]),
                "title": self.text(2),
                "description": self.text(5),
            }
            fields |= self.choice(
                [{}, {"age_limit": self.choice([None, 12, "-3", 2**31])}]
            )
            fields["genres"] = generate_list(make_item_factory("name"))
            for role in ("actors", "writers", "directors"):
                fields |= {
                    role: generate_list(make_item_factory("full_name")),
                    f"{role}_names": generate_list(
                        lambda: self.mostly("Ann", [None, 5, 5])
                    ),
                }
        elif entity == "persons":
            fields |= {
                "full_name": self.name(),
                **self.mostly({"films": generate_list(generate_film_item) * 2}, [{}]),
            }
        else:
            fields |= {"name": self.text(1), "description": self.text(4)}
        body = json.dumps(
            self.raw_object(fields),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            '"{}"',
            body[:-9],
            f"[{body}]",
            f"{body} x",
            f"{body},{body}",
            f"{body}]",
        ]
        malformed += [body.replace('"', "'"), '{"id": NaN}', f'{body},{{"end":0}}]']
        with_duplicate_keys = [
            '{"id": 1, "title": null, ' + body[1:],
            body[:-1] + ', "title": 5, "x": {"y": 1, "y": 2}}',
        ]
        body = self.mostly(self.mostly(body, with_duplicate_keys), malformed, 0.15)
        return line_id, self.mostly(entity, [None, "Movies"], 0.03), body, self.moment()


def awkward(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small catalogue and its feeds with a high rate of every data quality issue the tables allow."""
    rng = _EdgeCaseGenerator(seed)
    person_ids = [person(number) for number in range(rng.PEOPLE)] + [film(1)]
    ledger_rows = [
        (
            make_id(),
            entity,
            rng.choice(["success", "reject", "load_error", "other"]),
            rng.choice([None, "", "b", "a"]),
        )
        for entity, make_id in [
            ("movies", rng.film_id),
            ("persons", rng.person_id),
            ("genres", rng.genre_id),
            ("x", rng.film_id),
        ]
        for _ in range(60)
    ]
    query_texts = [rng.text(3) for _ in range(40)] + [
        film(2),
        "",
        None,
        "N/A",
        "ann",
        "lee camp",
        "camp the camp",
    ]
    return {
        "film_work": [
            (film(n), rng.text(3), rng.text(25), rng.rating(), rng.modified())
            for n in range(rng.FILMS)
        ]
        + [(film(99), "Unloaded", None, None, OLD)],
        "person": [(person_id, rng.name(), rng.modified()) for person_id in person_ids],
        "genre": [
            (
                genre(n),
                rng.choice(["Drama", "drama", "N/A"]) if n else None,
                rng.text(5),
                rng.modified(),
            )
            for n in range(rng.GENRES)
        ],
        "person_film_work": rng.with_copies([rng.credit() for _ in range(170)]),
        "genre_film_work": rng.with_copies(
            [
                (rng.mostly(rng.film_id(), [None]), rng.mostly(rng.genre_id(), [None]))
                for _ in range(110)
            ]
        ),
        "catalog_edits": rng.with_copies([rng.catalog_edit(n) for n in range(120)]),
        "credit_edits": rng.with_copies(
            [
                (2 * n + offset, *credit, rng.random() < 0.5, rng.moment())
                for n, credit in enumerate(rng.credit() for _ in range(90))
                for offset in (0, 1)
            ]
        ),
        "raw_documents": rng.with_copies([rng.raw_line(n) for n in range(600)]),
        "sync_ledger": list(dict.fromkeys(ledger_rows)),
        "stop_words": STOP_WORDS,
        "search_queries": [
            (
                n,
                text,
                rng.mostly(None, _NAMES + _BLANKS, 0.4),
                rng.mostly(None, [rng.genre_id()], 0.4),
            )
            for n, text in enumerate(query_texts)
        ],
        "search_log": rng.with_copies([rng.request(n) for n in range(150)]),
        "documents": [(n, rng.text(60)) for n in range(30)],
    }
