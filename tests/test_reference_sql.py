"""Every job that has reference SQL returns exactly the SQL's rows."""

import pytest

from telarana.plans import jobs, reference_sql
from tests.compare import duck, norm, rows_of

NAMES = reference_sql.names()

# Jobs that return the fields of a URL's newest capture: where distinct
# captures share the newest time, any one of them is a right answer.
NEWEST_CAPTURE_FIELDS = {"fetch_recorded"}

TIED_CAPTURES = """
WITH d AS (SELECT DISTINCT * FROM capture_log),
m AS (SELECT url, max(fetchedAt) AS t FROM d GROUP BY url)
SELECT d.url, d.status, d.charset, d.body, d.failure, d.message, d.fetchedAt
FROM d JOIN m ON d.url = m.url AND d.fetchedAt = m.t
WHERE d.url IN (SELECT d.url FROM d JOIN m ON d.url = m.url AND d.fetchedAt = m.t GROUP BY d.url HAVING count(*) > 1)
"""


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder)
    cols, expected = duck(folder, reference_sql.load(name))
    assert got.columns == cols
    have = rows_of(got)
    if name in NEWEST_CAPTURE_FIELDS:
        _, tied = duck(folder, TIED_CAPTURES)
        tied_urls = {r[0] for r in tied}
        for row in have:
            if row[0] in tied_urls:
                assert tuple(norm(x) for x in row) in tied
        have = [r for r in have if r[0] not in tied_urls]
        expected = [r for r in expected if r[0] not in tied_urls]
    assert have == expected
