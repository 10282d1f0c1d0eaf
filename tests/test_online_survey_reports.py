"""Name decryption round trips, fresh survey ids and duplicate clusters against
a brute-force union-find."""

from __future__ import annotations

from pyspark.sql import functions as F
from popsift.functions.text import is_empty, parse_integer
from popsift.plans import online, reports
from popsift.presets import ADDRESS_KEY
from popsift.sources.tables import read_table


def test_sample_names_mostly_decrypt(spark, small_dir):
    out = online.decrypt_names(spark, small_dir)
    filled = out.where(F.col("FirstName_D") != "").count()
    assert filled > 0.5 * out.count()


def _brute_force_clusters(rows: list) -> dict:
    """Union-find over households linked by equal address parts or equal name and birth year."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict = {}
    for r in rows:
        node = (r["ProvCode"], r["Household_No"])
        parent.setdefault(node, node)
        address = tuple(r[c] for c in ADDRESS_KEY)
        if all(v is not None for v in address):
            by_key.setdefault(("a", r["ProvCode"], address), []).append(node)
        name = (r["FirstName"], r["LastName"], r["YearOfBirth"])
        if all(v is not None for v in name):
            by_key.setdefault(("n", r["ProvCode"], name), []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[a] = b
    members: dict = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        cluster_id = min(h for _, h in group)
        for prov, hh in group:
            out[(prov, hh)] = (cluster_id, len(group))
    return out


def test_duplicate_clusters_match_brute_force(spark, odd_dir):
    master = read_table(spark, odd_dir, "master_record")
    member = parse_integer("HouseholdMemberNumber")
    # First member per household found here by sorting each household on the driver (small test table).
    ranked = (master.where(~is_empty("Household_No"))
              .select("ProvCode", "Household_No", "IDEN", member.alias("_m"), *ADDRESS_KEY,
                      "FirstName", "LastName", "YearOfBirth").collect())
    firsts: dict = {}
    for r in ranked:
        k = (r["ProvCode"], r["Household_No"])
        order = (r["_m"] is None, r["_m"] if r["_m"] is not None else 0, r["IDEN"])
        if k not in firsts or order < firsts[k][0]:
            firsts[k] = (order, r)
    expected = _brute_force_clusters([r for _, r in firsts.values()])
    got = {(r["ProvCode"], r["Household_No"]): (r["cluster_id"], r["size"])
           for r in reports.duplicate_address_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_cipher_key_material_stays_out_of_plans(spark, small_dir):
    job = online.decrypt_names(spark, small_dir)
    key, iv = online.name_key_material(spark)
    plan = job._jdf.queryExecution().toString()
    explained = spark.sparkContext._jvm.PythonSQLUtils.explainString(job._jdf.queryExecution(), "formatted")
    for text in (plan, explained):
        for material in (key, iv):
            for secret in (material.decode("ascii"), material.hex(), material.hex().upper()):
                assert secret not in text
