"""Small line tables built from text, for hand-checked answers.

All log text here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evotrace.sources.tables import LINE_SCHEMA


def lines_table(spark: SparkSession, files: dict[str, str], copies: tuple = (),
                shuffle: bool = True) -> DataFrame:
    """A line table from {path: text}. ``copies`` lists (path, line_no) to deliver twice."""
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.strip("\n").split("\n")):
            rows.append((path, i, line))
    rows += [r for r in rows if (r[0], r[1]) in set(copies)]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, LINE_SCHEMA)


# Measurement logs: a noise line, a rotated part, a repeated metric name, trailing text,
# ticks only one experiment has, and an experiment name reused across series.
MEASUREMENT_LOGS = {
    "/logs/2/e1/n1/console.log": """
2024-01-01 10:00:00.000 [info] <0.7.0> Application started
2024-01-01 10:00:01.000 [info] <0.101.0> <MEASUREMENT-1> <STEP-10> [{best_fitness,-10.0},{total_energy,100}]
2024-01-01 10:00:01.500 [info] <0.102.0> <MEASUREMENT-1> <STEP-12> [{best_fitness,-8.0},{total_energy,200}]
2024-01-01 10:00:02.000 [info] <0.101.0> <MEASUREMENT-2> <STEP-20> [{best_fitness,-1},{best_fitness,-9.0},{total_energy,110}]
""",
    "/logs/2/e1/n2/console.log": """
2024-01-01 10:00:01.000 [info] <0.101.0> <MEASUREMENT-1> <STEP-9> [{best_fitness,-12.0},{total_energy,300}] trailing text
""",
    "/logs/2/e1/n2/console.log.0": """
2024-01-01 09:00:01.000 [info] <0.101.0> <MEASUREMENT-1> <STEP-9> [{best_fitness,999},{total_energy,999}]
""",
    "/logs/2/e2/n1/console.log": """
2024-01-01 11:00:01.000 [info] <0.101.0> <MEASUREMENT-1> <STEP-11> [{best_fitness,-4.0},{total_energy,400}]
2024-01-01 11:00:10.000 [info] <0.101.0> <MEASUREMENT-10> <STEP-99> [{best_fitness,-1.5},{total_energy,90}]
""",
    "/logs/10/e1/n1/console.log": """
2024-01-01 12:00:01.000 [info] <0.101.0> <MEASUREMENT-1> <STEP-10> [{best_fitness,-3.0},{total_energy,50}]
""",
}

# Throughput logs: both excluded window ends and the fixed divisor.
THROUGHPUT_LOGS = {
    "/runs/2/e1/n1/console.log": """
2024-01-01 10:00:50.000 [info] <0.101.0> <MEASUREMENT-50> <STEP-1> [{reproduction,1000}]
2024-01-01 10:00:51.000 [info] <0.101.0> <MEASUREMENT-51> <STEP-2> [{reproduction,100}]
2024-01-01 10:04:09.000 [info] <0.101.0> <MEASUREMENT-249> <STEP-3> [{reproduction,300}]
2024-01-01 10:04:10.000 [info] <0.101.0> <MEASUREMENT-250> <STEP-4> [{reproduction,1000}]
""",
    "/runs/2/e1/n2/console.log": """
2024-01-01 10:01:40.000 [info] <0.101.0> <MEASUREMENT-100> <STEP-1> [{reproduction,200}]
""",
    "/runs/2/e2/n1/console.log": """
2024-01-01 11:01:40.000 [info] <0.101.0> <MEASUREMENT-100> <STEP-1> [{reproduction,100}]
""",
    "/runs/2/e3/n1/console.log": """
2024-01-01 12:00:10.000 [info] <0.101.0> <MEASUREMENT-10> <STEP-1> [{reproduction,999}]
""",
    "/runs/10/e1/n1/console.log": """
2024-01-01 13:01:40.000 [info] <0.101.0> <MEASUREMENT-100> <STEP-1> [{reproduction,1000}]
""",
    "/runs/big/e1/n1/console.log": """
2024-01-01 13:01:40.000 [info] <0.101.0> <MEASUREMENT-100> <STEP-1> [{reproduction,7}]
""",
}

# Metric files: a repeated timestamp, unordered lines, different start times, an extra
# field, a gap, values on both thresholds, an exponent and NaN.
METRIC_FILES = {
    "/results/A/e1/h1/n1/p1/agents_count": "100,50\n101,99\n101,12\n102,0",
    "/results/A/e1/h1/n1/p2/agents_count": "201,10\n200,5\n202,3",
    "/results/A/e2/h1/n1/p1/agents_count": "500,20,ignored\n501,7\n503,40",
    "/results/A/e1/h1/n1/p1/fitness": "100,-10000\n101,-50\n102,-20",
    "/results/A/e1/h1/n1/p2/fitness": "200,-99999\n201,-70\n202,-10",
    "/results/A/e2/h1/n1/p1/fitness": "500,-9999\n501,-3e1\n503,nan",
}

# Population log: two points in one second, a skipped negative value, a repeated name,
# an empty payload, a line in the measurement format, and the midnight wrap.
POPULATION_LOG = {
    "/monitor/m/mon_1/n0/console.log": """
2024-01-01 23:59:58.100 [info] <0.101.0> [{total_energy,100},{agents_count,10}]
2024-01-01 23:59:58.900 [info] <0.101.0> [{total_energy,90},{best_fitness,-3.5}]
2024-01-01 23:59:59.000 [info] <0.102.0> [{total_energy,1},{total_energy,70},{migration,2}]
2024-01-01 23:59:59.500 [info] <0.103.0> []
2024-01-01 23:59:59.700 [info] <0.101.0> <MEASUREMENT-1> <STEP-1> [{total_energy,5}]
2024-01-02 00:00:01.000 [info] <0.101.0> [{total_energy,80},{total_energy,-12}]
""",
}
