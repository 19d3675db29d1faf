"""The diversifying re-rank never passes over a better or an equally good earlier candidate."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import ranking

GENRES = ["A", "B", "C", "D", ""]


def gain(candidate, earlier, weight):
    """A candidate's worth after some picks: its score, and how little its genres repeat those of any one pick."""
    own = candidate["genres"] or []
    overlap = max((len(set(own) & set(p["genres"] or [])) / len(own) for p in earlier), default=0) if own else 0
    return round((1 - weight) * candidate["score"] + weight * (1 - overlap), 10)


candidate = st.fixed_dictionaries(
    {
        "score": st.integers(min_value=0, max_value=50).map(lambda x: x / 10),
        "genres": st.one_of(st.none(), st.lists(st.sampled_from(GENRES), max_size=4)),
    }
)


@settings(max_examples=25, deadline=None)
@given(st.lists(candidate, max_size=9), st.integers(min_value=1, max_value=6), st.sampled_from([0.0, 0.3, 1.0]))
def test_each_pick_is_the_best_one_left(spark, cands, n, weight):
    ordered = sorted(cands, key=lambda c: -c["score"])
    rows = [dict(c, movie_id=i) for i, c in enumerate(ordered)]
    df = spark.createDataFrame(
        [(i, r["movie_id"], r["score"], r["genres"]) for i, r in enumerate(rows)] or [(0, 0, 0.0, None)],
        "pos int, movie_id long, score double, genres array<string>",
    )
    if not rows:
        df = df.limit(0)
    packed = df.agg(F.sort_array(F.collect_list(F.struct("pos", "movie_id", "score", "genres"))).alias("c"))
    got = packed.select(ranking.diversify(F.coalesce("c", F.array()), n, weight).alias("p")).first().p or []
    ids = [p.movie_id for p in got]
    for k in range(1, len(ids)):
        earlier = [rows[i] for i in ids[:k]]
        chosen = (-gain(rows[ids[k]], earlier, weight), ids[k])
        assert all(chosen <= (-gain(r, earlier, weight), r["movie_id"]) for r in rows if r["movie_id"] not in ids[:k])
    assert len(ids) == min(n, len(rows)) and len(set(ids)) == len(ids)
    if rows:
        assert ids[0] == 0
    if weight == 0.0:
        assert ids == [r["movie_id"] for r in rows[:n]]
