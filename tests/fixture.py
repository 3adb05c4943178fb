"""A seven-wine catalogue with hand-checked answers.

All rows are made up for the tests. Wine 4 is unrated and has no text,
wine 5 has the best mean but only two votes, wines 1 and 3 differ in region
but share most other fields, wine 7 has a one-letter region and the pairing
'English', and wines 6 and 7 share their only rater.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellarlens.sources.tables import SCHEMAS

WINES = [
    (1, "Alba Tinto", "Tinto", "Chile", "Valle Central", 13.5, "Casa Alba", 16, 750, "Merlot, Syrah", 2018,
     "Carnes vermelhas, Queijos", None),
    (2, "Brisa Branco", "Branco", "Chile", "Valle Central", 12.0, "Casa Brisa", 9, 750, "Chardonnay", 2019,
     "Peixes, Queijos", None),
    (3, "Cume Reserva", "Tinto", "Espanha", "Castilla-La Mancha", 14.0, "Casa Alba", 17, 750, "Merlot, Syrah",
     2016, "Carnes vermelhas, Queijos", None),
    (4, "Dália Rosé", "Rosé", "Espanha", "Castilla-León", None, None, 10, 375, None, None, None, None),
    (5, "Eira Velha", "Tinto", "Portugal", "Dão", 13.0, "Quinta Eira", 16, 750, "Syrah, Touriga Nacional", 2017,
     "Carnes brancas, Carnes vermelhas", None),
    (6, "Foz Brut", "Espumante", "Brasil", "Serra Gaúcha", 11.5, "Casa Foz", 6, 750, "Chardonnay", None,
     "Peixes e camarão", None),
    (7, "Gala Doce", "Branco", "Brasil", "X", 8.0, "Casa Foz", 7, 500, "Moscatel", 2020, "English", None),
]

USERS = [
    (1, "User 1", "F", "Chef", 31), (2, "User 2", "M", "Teacher", 45), (3, "User 3", None, None, None),
    (4, "User 4", "F", "Nurse", 28), (5, "User 5", "M", "Chef", 52), (6, "User 6", None, "Pilot", 39),
    (7, "User 7", "F", "Farmer", 60),
]

RATINGS = [
    (1, 1, 5.0), (1, 2, 4.0), (1, 3, 4.0), (1, 4, 3.0), (1, 5, 4.0),
    (2, 1, 4.0), (2, 2, 5.0), (2, 3, 4.5), (2, 5, 4.5),
    (3, 1, 2.0), (3, 4, 3.0), (3, 5, 1.0),
    (5, 2, 5.0), (5, 3, 5.0),
    (6, 6, 3.0), (7, 6, 4.0),
]


def child_rows(column: int) -> list[tuple]:
    rows = []
    for w in WINES:
        if w[column] is not None:
            rows.extend((w[0], v) for v in w[column].split(", "))
    return rows


def write_fixture(spark: SparkSession, folder: str, ratings=None, wines=None) -> str:
    """Write the fixture tables as Parquet files named like the real ones."""
    wines = WINES if wines is None else wines
    tables = {
        "wines": wines,
        "wine_grape": child_rows(9),
        "wine_harmonization": child_rows(11),
        "wine_users": USERS,
        "wine_ratings": RATINGS if ratings is None else ratings,
        "rating_feed": [],
        "upload_lines": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
