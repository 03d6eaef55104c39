"""Synthetic training tables in which salary depends on the text by a known rule, mixed with edge-case rows."""

import random

from tests import awkward
from tests.support import read_table_rows, write_table

BASE_SALARY_BY_LEVEL = {
    "intern": 35,
    "junior": 60,
    "associate": 90,
    "senior": 140,
    "chief": 260,
}
SKILL_PREMIUMS = {"spark": 25, "SQL": 10, "rust": 30, "excel": 0, "forklift": -10}
FILLER_WORDS = "the our and team office remote friendly customers reports weekly build plan review, (hybrid)".split()


def write_tables(output_dir, num_pairs=900, num_offers=150):
    awkward.write_tables(output_dir)
    rng = random.Random(1)

    def extend_table(name, rows, max_existing_rows=None):
        write_table(
            output_dir / f"{name}.parquet",
            name,
            [*read_table_rows(output_dir, name)[:max_existing_rows], *rows],
        )

    average_rows = [(10_000 + 2 * n, *_generate_vacancy(rng)) for n in range(num_pairs)]
    extend_table(
        "salary_averages",
        [(line_no, text, f"{salary:.1f}") for line_no, text, salary in average_rows],
        max_existing_rows=60,
    )
    range_rows = [(10_000 + 2 * n, *_generate_vacancy(rng)) for n in range(num_pairs)]
    extend_table(
        "salary_ranges",
        [
            (line_no, text, salary * 900.0, salary * 1100.0)
            for line_no, text, salary in range_rows
        ],
        max_existing_rows=40,
    )
    extend_table("flat_offers", [_offer(rng, 10_000 + n) for n in range(num_offers)])


def _generate_vacancy(rng):
    """Return a job description and its salary in thousands. Higher levels mention "experience" more often."""
    rank, level = rng.choice(list(enumerate(BASE_SALARY_BY_LEVEL)))
    skills = rng.sample(list(SKILL_PREMIUMS), 2)
    words = [
        level,
        *skills,
        *["experience"] * (rank + rng.randint(0, 2)),
        *rng.sample(FILLER_WORDS, 5),
    ]
    text = " ".join([*words, f"firm{rng.randrange(300)}"])
    salary = (
        BASE_SALARY_BY_LEVEL[level]
        + sum(SKILL_PREMIUMS[skill] for skill in skills)
        + rng.randint(-12, 12)
    )
    return text.upper() if rng.random() < 0.1 else text, salary


def _offer(rng, offer_id):
    day = rng.choice(awkward.DAYS[:3])
    location = rng.choice(awkward.LOCATIONS)
    tags = rng.sample(list(SKILL_PREMIUMS), 2)
    return (
        offer_id,
        day,
        offer_id,
        "2024-03-02",
        f"Role {offer_id}",
        location,
        tags,
        "Acme",
        f"<p>{_generate_vacancy(rng)[0]}</p>",
    )
