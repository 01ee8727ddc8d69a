"""Generate random input tables with frequent ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import json
import random
from datetime import timedelta

from tests.building import (
    DAY,
    HOUR,
    base_url,
    block,
    jan,
    reading,
    record,
    make_response,
    series,
    make_staged_block,
    stats_url,
    write_inputs,
)

TICK = timedelta(microseconds=1)
NUMBERS = [
    None,
    -32768,
    -1,
    0,
    39,
    40,
    100,
    101,
    105,
    106,
    190,
    219,
    220,
    221,
    240,
    1000,
    32767,
]
LABELS = [
    *[None, "", "low", "high", "high", "very high", "High", " high", "high ", "hígh"],
    *['say "high"', "a,b", "two\nlines", "back\\slash", "😀" * 50, "x" * 51],
    *["a\r\nb", '"', "#x", "\t", "NULL", "%s"],
]
EDGE_CASE_JSON_VALUES = [
    None,
    "7",
    7.5,
    32768,
    True,
    [],
    {},
    "2024-02-30T00:00Z",
    "2024-01-01T00:00Z\n",
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "<html>",
        '{"data":[',
        '{"data":[]} x',
        "{}{}",
        "{'data':[]}",
        "null",
        "[]",
        "7",
    ],
    *[
        '{"data":null}',
        '{"Data":[]}',
        '{"data":{}}',
        '{"data":"[]"}',
        ' {"data": [] ,"é":1}\n',
    ],
]
EDGE_CASE_CSV_FIELDS = [
    *["", '""', '"7"', "7.0", "7.5", "007", "-0", "+7", " 7", "#7", "40000"],
    *['a"b', '"a"b', '"a,""b"""', '"""', '"a\\"'],
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2024-01-05T00:00:00",
    "2024-02-30T00:00:00Z",
    " 2024-01-05T00:00:00Z",
]


class FuzzDataGenerator(random.Random):
    """Generates random rows for each input table."""

    def write(self, output_dir):
        return write_inputs(
            output_dir,
            grid_series=[
                series(1),
                series(2, start=jan(3)),
                series(3, start=None),
                series(4, zone_id=None, start=jan(54)),
                dict(series(6, zone_id=2, start=jan(55)), base_url=base_url(1)),
            ],
            band_limits=[
                dict(yr=2024, lo=0, hi=300, label="low"),
                dict(yr=2024, lo=100, hi=190, label="high"),
                dict(yr=2024, lo=200, hi=200, label="empty"),
            ],
            grid_readings=self.many(self.reading, 900, repeats=True),
            range_requests=self.numbered("range_id", self.range_request, 150),
            stats_responses=self.many(self.stats_response, 500),
            staged_blocks=self.staged_blocks(),
            stored_blocks=self.many(self.block, 900, repeats=True),
            snapshot_lines=self.numbered("line_no", self.snapshot_line, 400),
            task_runs=self.numbered("attempt_id", self.task_run, 700),
            model_scores=self.many(self.model_score, 40, repeats=True),
            beer_dim=[
                dict(id=n, name="Old", created_at=jan(0), updated_at=jan(9))
                for n in (1, 9)
            ],
            catalog_responses=self.many(self.catalog_response, 150),
        )

    def many(self, row_factory, count, repeats=False):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5 if repeats else 0)

    def numbered(self, id_column, row_factory, count):
        return [{**row_factory(), id_column: index + 1} for index in range(count)]

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def series_id(self):
        return self.choice([1, 1, 1, 2, 2, 3, 4, 5])

    def day(self):
        return jan(self.randint(1, 8))

    def moment(self):
        day = self.mostly(self.day(), jan(32), jan(45))
        return day + self.choice([-30, 0, 0, 30, 59, 60]) * timedelta(seconds=1)

    def block(self, day=None):
        day = day or jan(self.randint(-25, 20))
        return block(
            day + self.mostly(0 * HOUR, 4 * HOUR, 20 * HOUR, 9.5 * HOUR, TICK),
            *self.choices(NUMBERS, k=3),
            self.choice(LABELS),
            series_id=self.series_id(),
            length=self.mostly(
                DAY, 4 * HOUR, 4 * HOUR, 0 * HOUR, -DAY, DAY + TICK, 25 * HOUR
            ),
        )

    def reading(self):
        ts = jan(self.choice([0, 1, 7, 8])) + self.randrange(48) * HOUR / 2
        ts += self.mostly(0 * TICK, TICK, -TICK)
        received_at = ts + self.choice([-1, 0, 0, 24, 25, 48, 52, 240]) * HOUR
        return reading(
            self.mostly(ts, ts, None),
            self.choice(NUMBERS),
            received_at.replace(microsecond=0),
            series_id=self.series_id(),
            forecast=self.choice(NUMBERS),
        )

    def range_request(self):
        def make_timestamp_text(ts):
            offset = self.choice(["Z", "Z", "+00:00", "-03:00", "+0530", "-0030"])
            return self.mostly(ts.isoformat() + offset, *EDGE_CASE_TIMESTAMPS)

        start = self.day() - self.choice([0, 0, 1, 50]) * HOUR
        series_id = self.series_id()
        param_strings = [None, "", "size", "a b", "*~%7E", "é&=😀"]
        params = [
            dict(name=self.choice(param_strings), value=self.choice(param_strings))
            for _ in range(3)
        ]
        return dict(
            series_id=series_id,
            base_url=base_url(series_id),
            endpoint=self.mostly("stats", None, "Stats"),
            start_text=make_timestamp_text(start),
            end_text=make_timestamp_text(
                start + self.choice([-1, 0, 1, 1, 1, 30, 31, 62, 180]) * DAY
            ),
            block_hours=self.choice([None, 0, 1, 5, 7, 24, 24, 24, 25]),
            params=self.mostly(params[: self.randrange(4)], None),
        )

    def wire_record(self):
        api_record = record(self.block(self.day()))
        parent = self.choice([api_record, api_record["intensity"]])
        field_name = self.choice(list(parent))
        if self.random() < 0.15:
            parent[field_name] = self.choice(EDGE_CASE_JSON_VALUES)
        elif self.random() < 0.1:
            parent[field_name.upper()] = parent.pop(field_name)
        return self.mostly(api_record, api_record, None, 7, [api_record])

    def stats_response(self):
        run_ts, series_id = self.day(), self.series_id()
        date_range = self.mostly(
            (run_ts, run_ts + DAY),
            (jan(54), jan(55)),
            (jan(-1), jan(29)),
            (run_ts, jan(0)),
        )
        body = json.dumps({"data": self.many(self.wire_record, self.randrange(5))})
        return make_response(
            self.mostly(body, *EDGE_CASE_BODIES),
            self.moment(),
            run=self.mostly(run_ts, run_ts + HOUR),
            status=self.mostly(200, None, 204, 500),
            series_id=series_id,
            job=self.choice(["daily", "daily", "Daily", "intraday", "refresh"]),
            url=stats_url(
                *date_range, series_id, self.mostly(24, 4, 4, "04", 100, "x")
            ),
        )

    def staged_blocks(self):
        rows = []
        for load_id in range(1, 200):
            loaded_at, run_ts = self.moment(), self.day()
            for pos in range(self.randint(1, 4)):
                row = make_staged_block(
                    self.block(self.day()), loaded_at, load_id, pos, run_ts
                )
                rows.append(
                    {
                        **row,
                        **self.mostly({}, {}, {"from_date": None}, {"to_date": None}),
                    }
                )
        return rows + self.choices(rows, k=60)

    def snapshot_line(self):
        api_record = record(self.block())
        fields = [
            str(self.randrange(99)),
            api_record["from"],
            api_record["to"],
            "200",
            "100",
            "-1.0",
            "low",
        ]
        fields[self.randrange(7)] = self.choice(
            [*EDGE_CASE_CSV_FIELDS, "x" * 51, '"a\nb"', "9" * 19, "101"]
        )
        line = ",".join(fields)
        file_id = self.randrange(6)
        return dict(
            file_id=file_id,
            series_id=file_id // 2 + 1,
            written_at=jan(2 if file_id == 0 else 1),
            line=self.mostly(line, "", f"{line},", line.partition(",")[2], ",from,to"),
        )

    def task_run(self):
        return dict(
            workflow=self.mostly("grid_daily", "Grid_daily", "100% é"),
            series_id=self.mostly(self.series_id(), None),
            run_date=self.day().date(),
            task_key=self.choice(["load", "load", "notify", "notify", "Load"]),
            try_number=1,
            status=self.choice(["success", "success", "failed", "SUCCESS", None]),
            started_at=self.mostly(self.moment(), None),
        )

    def model_score(self):
        score = self.choice([None, float("nan"), 0.25, 0.5, -1.0])
        return dict(
            run_id=self.randrange(20), candidate=self.choice(["A", None]), score=score
        )

    def catalog_response(self):
        def make_product():
            field_names = self.sample(
                ["name", "style", "brand", "hop", "uid", "Name"], 4
            )
            values = {
                name: self.mostly(self.choice(["Ale", "Ale ", None]), 7)
                for name in field_names
            }
            nested = self.sample(
                [("a", {"b": {"c": 1.5}, "e": {}}), ("a.b", {"c": [1, 2]})], 2
            )
            return dict(
                nested,
                id=self.mostly(self.randrange(5), None, "1", 1.5, 2**63),
                **values,
            )

        records = [
            self.mostly(make_product(), None, {}, []) for _ in range(self.randrange(4))
        ]
        body = json.dumps(self.mostly(records, {"data": records}))
        return make_response(
            self.mostly(body, *EDGE_CASE_BODIES),
            self.moment(),
            status=self.choice([200, 200, 200, None, 500]),
            endpoint=self.mostly("beers", "components", "../odd name"),
            url=f"https://catalog.example/{self.randrange(50)}",
        )
