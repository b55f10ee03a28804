import itertools
import random

from pyspark.sql import functions as F

from wareflow.llm.fingerprints import likeness, search, simhash
from tests.llm.texts import ODD_TEXTS, odd_documents


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    half = base[:200] + [f"z{k}" for k in range(200)]
    other = [f"q{k}" for k in range(400)]
    df = spark.createDataFrame([(" ".join(base), " ".join(base), " ".join(half), " ".join(other))], "a string, b string, c string, d string")
    same, edited, apart = df.select(*[likeness(simhash(F.col("a")), simhash(F.col(x))) for x in "bcd"]).first()
    assert same == 1.0 and 0.58 < edited < 0.85 and 0.35 < apart < 0.62


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(2)
    values = []
    for _ in range(40):
        base = rng.getrandbits(128)
        values += [base]
        for _ in range(6):
            changed = base
            for bit in rng.sample(range(128), rng.randrange(0, 9)):
                changed ^= 1 << bit
            values.append(changed)
    texts = [f"{v:032x}" for v in values] + [None, f"{values[0]:032x}"]
    df = spark.createDataFrame([(t,) for t in texts], "fingerprint string")
    for radius in (0, 3, 6):
        want = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count())
                for a, b in itertools.product(set(values), repeat=2) if (a ^ b).bit_count() <= radius}
        assert {tuple(r) for r in search(df, df, radius).collect()} == want


def test_odd_rows(spark):
    rows = odd_documents(spark).withColumn("f", simhash(F.col("text"))).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS) and all(len(r.f) == 32 for r in rows)
    assert rows[0].f == rows[1].f == rows[2].f == "0" * 32 and rows[3].f == rows[4].f
    assert odd_documents(spark).limit(0).select(simhash(F.col("text"))).count() == 0
