"""Events are read from QuakeML whatever else the files hold."""

from __future__ import annotations

import datetime as dt

from faultline import tables
from faultline.plans import catalog_jobs
from faultline.session import published

# A made-up file: other elements and comments, one event in reverse order, one without any content.
FILE = """<?xml version="1.0" encoding="UTF-8"?>
<q:quakeml xmlns:q="http://quakeml.org/xmlns/quakeml/1.2" xmlns="http://quakeml.org/xmlns/bed/1.2">
<eventParameters publicID="quakeml:test/all">
<event publicID="quakeml:test/1"><description><text>a &amp; b</text></description>
  <pick publicID="p1"><time><value>1999-01-01T00:00:00Z</value></time></pick>
  <preferredOriginID>o2</preferredOriginID>
  <origin publicID="o1"><time><value>2001-01-01T00:00:00Z</value></time></origin>
  <!-- a comment -->
  <origin publicID="o2"><depth><value>7500</value><uncertainty>10</uncertainty></depth>
    <longitude><value> -117.5 </value></longitude><latitude><value>34.25</value></latitude>
    <time><value>2001-02-03T04:05:06.789012</value></time></origin>
  <magnitude publicID="m1"><type> Mw </type><mag><value>4.5</value></mag></magnitude></event>
<event publicID="e2"><magnitude publicID="m2"><mag><value>3</value></mag></magnitude>
  <preferredMagnitudeID>unknown</preferredMagnitudeID></event>
<event publicID="e3"/>
</eventParameters></q:quakeml>"""


def test_events_keep_their_preferred_values(spark, tmp_path):
    (tmp_path / "events.xml").write_text(FILE)
    rows = {r["event_id"]: tuple(r)[1:] for r in catalog_jobs.import_quakeml(spark, f"file://{tmp_path}/events.xml").collect()}
    time = dt.datetime(2001, 2, 3, 4, 5, 6, 789012)
    found = rows.pop("quakeml:test/1")
    assert found[0].astimezone(dt.timezone.utc).replace(tzinfo=None) == time
    assert found[1:] == (34.25, -117.5, 7.5, 4.5, "Mw")
    assert rows == {"e2": (None, None, None, None, 3.0, None), "e3": (None,) * 6}
    stored = tables.quake_catalog(spark, published(spark, "imported_catalog"))
    assert {r["network"] for r in stored.select("network").collect()} == {"test", "unknown"}
