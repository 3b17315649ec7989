"""Facilities that are registered under several ids.

Two records match when they lie in one municipality, belong to one group, have similar names and
share their address or position. Only records that could match are compared:

*   Equal records under several ids are one from the start.
*   A record is looked for at its address and in the cubes of space that are in reach.
*   A change of one character touches three letter triples of a name. So of two similar names, put
    in order by hash, the first few triples have one in common (``name_marks``).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.geo import great_circle_km, sphere_position
from caremap.functions.text import fold_text
from caremap.operators.components import connected_components
from caremap.session import ensure_checkpoint_dir

#: Farthest distance of two records of one facility, and the side of the cubes they are sought in.
MAX_KM, CELL_KM = 0.1, 0.4


def name_marks(name: Column) -> Column:
    """Numbers of which any two similar names share one.

    Names are similar when 20 times their edit distance is at most 3 times the longer one's length,
    so the distance is at most 3/17 of either length.
    """
    text = F.concat(F.lit("  "), name, F.lit("  "))
    triples = F.transform(F.sequence(F.lit(1), F.length(name) + 2), lambda k: F.substring(text, k, F.lit(3)))
    # A triple's second occurrence counts as another triple. Equal triples lie side by side in order.
    ordered = F.array_sort(triples)
    numbered = F.transform(ordered, lambda t, k: F.xxhash64(t, k - F.array_position(ordered, t)))
    return F.slice(F.array_sort(numbered), F.lit(1), 3 * F.floor(F.length(name) * 3 / 17).cast("int") + 1)


def _places(record: str) -> Column:
    """Numbers of which two records at one address, or within MAX_KM, share one."""
    numvoie, voie, lon, lat = (F.col(f"{record}.{c}") for c in ("numvoie", "voie", "longitude", "latitude"))
    address = F.when(numvoie.isNotNull() & voie.isNotNull(), F.xxhash64(numvoie, voie))
    # The point halfway between two records is at most half the distance from both.
    reach = MAX_KM / 2 + 1e-6
    corners = [F.when(lon.isNotNull() & lat.isNotNull(), F.xxhash64(*[
        F.floor((axis + side * reach) / CELL_KM) for axis, side in zip(sphere_position(lon, lat), sides)]))
        for sides in product((-1, 1), repeat=3)]
    return F.array_distinct(F.array_compact(F.array(address, *corners)))


def _match() -> Column:
    """Whether the records x and y, of one municipality and group, are of one facility."""
    x, y = ({c: F.col(f"{r}.{c}") for c in ("name", "numvoie", "voie", "longitude", "latitude")} for r in "xy")
    distance = F.levenshtein(x["name"], y["name"])
    similar = 20 * distance <= 3 * F.greatest(F.length(x["name"]), F.length(y["name"]))
    near = great_circle_km(x["longitude"], x["latitude"], y["longitude"], y["latitude"]) <= MAX_KM
    same_address = (x["numvoie"] == y["numvoie"]) & (x["voie"] == y["voie"])
    return similar & (F.coalesce(near, F.lit(False)) | F.coalesce(same_address, F.lit(False)))


def duplicate_registrations(facilities: DataFrame) -> DataFrame:
    """Every facility id that has a match: nofinesset, id_groupe, nb_membres.

    ``facilities`` are curated, one row for each id. Matches carry over to a group, named after its
    smallest id. Case and accents of names do not matter. Records without a name, municipality or
    group, or with neither an address nor a position, match nothing.
    """
    ensure_checkpoint_dir(facilities.sparkSession)
    record = F.struct("code_insee", "groupe", fold_text("rs").alias("name"), "numvoie", "voie", "longitude", "latitude")
    # Stored before any use, as each use would convert the position and fold the name again.
    rows = facilities.select("nofinesset", record.alias("record")).checkpoint().where(
        "nofinesset is not null and record.code_insee is not null and record.groupe is not null and record.name <> ''"
    ).where("(record.numvoie is not null and record.voie is not null)"
            " or (record.longitude is not null and record.latitude is not null)")
    records = rows.groupBy("record").agg(F.min("nofinesset").alias("node")).select(
        "node", "record", _places("record").alias("places"), name_marks(F.col("record.name")).alias("marks")).checkpoint()

    marked = records.select("node", "record.code_insee", "record.groupe", F.explode("places").alias("place"), "marks").select(
        "node", "code_insee", "groupe", "place", F.explode("marks").alias("mark"))
    posted = marked.select("node", F.xxhash64("code_insee", "groupe", "place", "mark").alias("key"))
    pairs = posted.withColumnRenamed("node", "a").join(posted.withColumnRenamed("node", "b"), "key").where(
        "a < b").select("a", "b").distinct()
    edges = (pairs.join(records.select(F.col("node").alias("a"), F.col("record").alias("x")), "a")
             .join(records.select(F.col("node").alias("b"), F.col("record").alias("y")), "b")
             .where("x.code_insee = y.code_insee and x.groupe = y.groupe").where(_match()).select("a", "b"))

    groups = records.join(connected_components(edges), "node", "left").select(
        "record", F.coalesce("component", "node").alias("id_groupe"))
    members = rows.join(groups, "record").select("nofinesset", "id_groupe").distinct()
    sizes = members.groupBy("id_groupe").agg(F.count(F.lit(1)).alias("nb_membres")).where("nb_membres > 1")
    return members.join(sizes, "id_groupe").select("nofinesset", "id_groupe", "nb_membres")
