"""People behind player names. The players are made up for the test."""

from __future__ import annotations

import datetime as dt

from touchline.plans.players import player_identity_links


def test_people_behind_one_name(spark):
    def row(name: str, year: int, age: str | None, club: str = "C") -> tuple:
        return name, "T", f"Cup {year}", club, age, dt.datetime(year, 7, 1, 12)

    rows = [row("A", 2030, "20-100"), row("A", 2030, "20-100"), row("A", 2034, "24-100", "D"),  # one person
            row("A", 2034, "35-007"), row("A", 2036, None),  # an older namesake, and an unknown age
            row("B", 2030, "20-100"), row("B", 2030, "20-200")]  # two of nearly one age in one competition
    found = player_identity_links(spark.createDataFrame(
        rows, "player string, team string, competition string, club string, age string, loaded_at timestamp"))
    assert {(r.player, r.competition, r.age, r.person, r.n_competitions, r.ambiguous) for r in found.collect()} == {
        ("A", "Cup 2030", "20-100", 2, 2, False), ("A", "Cup 2034", "24-100", 2, 2, False),
        ("A", "Cup 2034", "35-007", 1, 1, False), ("A", "Cup 2036", None, None, None, None),
        ("B", "Cup 2030", "20-100", 1, 1, True), ("B", "Cup 2030", "20-200", 1, 1, True)}
    assert found.count() == 6
