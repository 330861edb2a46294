import glob
import os
import tempfile

import pytest

from wordmill.plans import tiers as Q
from tests.oracle import assert_matches

CASES = [
    ("build_raw_tiers", Q.BUILD_RAW_TIERS_SQL),
    ("build_csv_tiers", Q.BUILD_CSV_TIERS_SQL),
    ("tier_sizes", Q.TIER_SIZES_SQL),
    ("shard_listing_check", Q.SHARD_LISTING_CHECK_SQL),
    ("orphan_objects", Q.ORPHAN_OBJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(Q, name)(spark, d), d, sql)


def test_tier_copies_lie_at_their_keys(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    for build, table, key, text in [(Q.build_raw_tiers, "corpus_lines", "path", "value"), (Q.build_csv_tiers, "csv_lines", "shard", "line")]:
        out = tempfile.mkdtemp()
        plan = build(spark, d, copy_to=out)
        lines = {}
        for r in spark.read.parquet(os.path.join(d, f"{table}.parquet")).orderBy(key, "line_no").collect():
            lines.setdefault(r[key], []).append((r[text] or "") + "\n")
        copies = 0
        for source, tier_key in plan.select(plan.columns[1], "tier_key").collect():
            parts = sorted(glob.glob(os.path.join(out, glob.escape(tier_key)) + "*"))
            assert bool(parts) == (source in lines), tier_key
            copies += len(parts)
            written = "".join(open(p, encoding="utf-8", newline="").read() for p in parts)
            assert written == "".join(lines.get(source, []))
        assert copies == sum(len([f for f in files if not f.endswith(".crc")]) for _, _, files in os.walk(out))
