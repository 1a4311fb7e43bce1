"""Small input tables covering edge cases found in real data. All data here is synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from foldcast import schema
from foldcast.schema import FEATURES, NUMERIC_COLUMNS, TEMPORAL_FEATURES

HEADER = "time," + ",".join(name.upper() for name in NUMERIC_COLUMNS)
ORIGIN = pd.Timestamp("2024-01-01", tz="UTC")
MODELS = (
    "deep_a",
    "deep_b",
    "shallow_a",
    "shallow_b",
    "net_a",
    "Deep_A",
    "deep_a ",
    "",
    "o'x\\/é=${env:HOME}",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(pdf: pd.DataFrame, column_types: dict[str, str]) -> pa.Table:
    """Convert to Arrow, storing missing doubles as NaN where the first column is an odd integer and as null otherwise."""
    first_column = pdf[next(iter(column_types))]
    use_null = first_column % 2 == 0 if first_column.dtype.kind == "i" else True
    return pa.table(
        {
            name: (
                pa.array(
                    pdf[name].to_numpy(float),
                    mask=(pdf[name].isna() & use_null).to_numpy(),
                )
                if data_type == "double"
                else pa.array(pdf[name], _ARROW_TYPES[data_type])
            )
            for name, data_type in column_types.items()
        }
    )


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def add_duplicates(pdf: pd.DataFrame, hot_copies: int = 0) -> pd.DataFrame:
    """Duplicate every 37th row, add `hot_copies` copies of one row to simulate skew, and randomize the row order."""
    hot_rows = pdf.iloc[[len(pdf) // 3] * hot_copies]
    return pd.concat([pdf, pdf.iloc[::37], hot_rows]).sample(frac=1, random_state=1)


def make_observations_table(history: pd.DataFrame, hot_copies: int = 0) -> pa.Table:
    return to_arrow_table(
        add_duplicates(history, hot_copies), schema.OBSERVATIONS_SCHEMA
    )


def replace_inf_with_nan(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.replace([np.inf, -np.inf], np.nan)


def _inject_invalid_values(
    values: np.ndarray, rng: np.random.Generator, fraction: float
) -> np.ndarray:
    invalid_values = rng.choice([np.nan, np.nan, np.inf, -np.inf], values.shape)
    return np.where(rng.random(values.shape) < fraction, invalid_values, values)


def make_learnable_history(n_rows: int = 3_000, seed: int = 7) -> pd.DataFrame:
    """Generate distinct, time-ordered rows whose targets depend on the features. One series has about half the rows."""
    rng = np.random.default_rng(seed)
    history = pd.DataFrame(
        rng.normal(size=(n_rows, len(FEATURES))), columns=list(FEATURES)
    )
    history["obs_id"] = 2**60 + 3 * np.argsort(
        np.argsort(np.arange(n_rows) + 40 * (rng.random(n_rows) < 0.05))
    )
    history["series_id"] = rng.choice(
        [2**40, -5, 0, 11], n_rows, p=[0.5, 0.3, 0.15, 0.05]
    )
    history["tick"] = np.arange(n_rows) * (500 * 86_400 // n_rows)
    series_position = history.groupby("series_id").cumcount()
    for phase, name in enumerate(TEMPORAL_FEATURES):
        history[name] = 0.6 * history[name] + np.sin(
            2 * np.pi * series_position / 96 + phase
        )
    noise = rng.normal(scale=0.3, size=(2, n_rows))
    history["y1"] = (
        history["c"] + 0.5 * history["e"] + 0.5 * history["c"] * history["g"] + noise[0]
    )
    history["y2"] = history["a"] - 0.5 * history["k"] + noise[1]
    history["trade_weight"] = rng.choice([0, 0.5, 2, -1], n_rows)
    columns_to_corrupt = [*NUMERIC_COLUMNS, "trade_weight"]
    history[columns_to_corrupt] = _inject_invalid_values(
        history[columns_to_corrupt].to_numpy(), rng, 0.01
    )
    return history.assign(day_no=history["tick"] // 86_400)


def make_edge_case_history() -> pd.DataFrame:
    """Generate a history with tick skew, late and tiny series, stuck and missing values, spikes, and degenerate columns."""
    history = make_learnable_history(2_400)
    history.loc[500:1299, ["tick", "day_no"]] = (
        history.loc[500, "tick"],
        history.loc[500, "day_no"],
    )
    history.loc[1700:1790:3, "series_id"] = 77
    history.loc[1600, "series_id"] = 78
    history.loc[300:1480, "i"] = 0.1
    history.loc[1250:1650, "f"] = np.nan
    history["j"] = history["j"].round() * 0.5
    history["m"] = history["m"].mask(history.index % 5 == 0, 0.3).round(2)
    history["g"] = 0.7
    history["n"] = np.nan
    history["h"] += 1e5
    history["l"] = history["l"].where(history["e"].isna(), 0.3)
    history.loc[history["series_id"] == 11, ["y1", "y2"]] = 0.1
    return history


def forecasts(history: pd.DataFrame) -> pa.Table:
    """Generate a forecast log with gaps, revisions, overlapping folds, unmatched obs_ids and near-identical names."""
    rng = np.random.default_rng(3)
    fold_ranges = [
        ("train", 1, 0, 90),
        ("val", 1, 200, 420),
        ("train", 2, 300, 390),
        ("val", 2, 380, 520),
    ]
    fold_ranges += [
        ("val", 3, 1590, 1720),
        ("train", 4, 10, 20),
        ("holdout", 0, 2200, 2330),
        ("VAL", 1, 0, 30),
    ]
    log = pd.concat(
        history.iloc[start:end].assign(
            stage=stage, fold_no=fold_no, model_name=model, skill=0.3 + 0.15 * index
        )
        for stage, fold_no, start, end in fold_ranges
        for index, model in enumerate(MODELS)
    )
    log = pd.concat(
        [log.sample(frac=0.9, random_state=1), log.sample(frac=0.1, random_state=2)],
        ignore_index=True,
    )
    for target in ("y1", "y2"):
        is_exact = (log["series_id"] == 11) & (log["model_name"] == "net_a")
        noise = log["skill"] * rng.normal(size=len(log)) * ~is_exact
        predictions = (replace_inf_with_nan(log[target]).fillna(0) + noise).mask(
            log["model_name"] == "", 0.25
        )
        log[f"pred_{target}"] = _inject_invalid_values(
            predictions.to_numpy(), rng, 0.02
        )
    log["obs_id"] += log["obs_id"] % 29 == 0
    return to_arrow_table(
        add_duplicates(log.assign(forecast_id=rng.permutation(len(log))), 3_000),
        schema.FORECASTS_SCHEMA,
    )


def live_ticks(history: pd.DataFrame, n_rows: int = 700) -> pa.Table:
    """Generate a feed with late-arriving rows, corrections, duplicates, a new series, and ticks overlapping the history."""
    rng = np.random.default_rng(5)
    feed = make_learnable_history(n_rows, seed=9).assign(
        event_id=np.arange(n_rows) - 50
    )
    feed["tick"] = history["tick"].max() + 900 * (np.arange(n_rows) - 60)
    feed.loc[100::9, "series_id"] = 4_000
    delay_seconds = rng.choice(
        [1, 30, 86_400, 86_400.000001, 200_000, -500],
        n_rows,
        p=[0.5, 0.38, 0.03, 0.03, 0.03, 0.03],
    )
    feed["received_at"] = (
        ORIGIN
        + pd.to_timedelta(feed["tick"], "s")
        + pd.to_timedelta(np.rint(delay_seconds * 1e6), "us")
    )
    corrections = feed.iloc[::23].assign(
        event_id=lambda pdf: pdf["event_id"] + 10_000, a=9.0
    )
    return to_arrow_table(
        add_duplicates(pd.concat([feed, corrections]), 300), schema.LIVE_TICKS_SCHEMA
    )


def make_csv_line(time: object, first_value: str = "1.5", separator: str = ",") -> str:
    return separator.join(
        [str(time), first_value, *(str(i) for i in range(len(NUMERIC_COLUMNS) - 1))]
    )


def make_csv_files() -> dict[str, list[str | None]]:
    """Return CSV lines by file name, including deliberately malformed headers and records."""
    valid_fields = [
        "7",
        "-.5",
        "+2.",
        "1e-3",
        "4.5E+01",
        " 3 ",
        "",
        "NA",
        "n/A",
        "nan",
        "NULL",
        "-0",
        "1e-999",
    ]
    invalid_fields = [
        "1e999",
        "inf",
        "Infinity",
        "0x1A",
        "١٢",
        "1d",
        "1f",
        ".",
        "1e",
        "1_0",
        "\t1",
        "1\n",
        "1 2",
        "--1",
    ]
    invalid_fields.append("9" * 5_000 + "x")
    times = ["", "-1", "+1", "1.0", "1" * 19, "٣", "9" * 18, "007", "5\n"]
    reversed_header = ",".join(reversed(HEADER.split(",")))
    return {
        "s1/numbers.csv": [
            HEADER,
            *(
                make_csv_line(index % 9, field)
                for index, field in enumerate(valid_fields + invalid_fields)
            ),
        ],
        "s1/shapes.csv": [
            HEADER,
            None,
            " \r",
            "1,2",
            make_csv_line(1, "1", ";"),
            HEADER,
            make_csv_line(2) + ",",
            make_csv_line(3),
        ],
        "s1/times.csv": [
            f"\ufeff{HEADER}\r",
            *(make_csv_line(time) + "\r" for time in times),
        ],
        "s2/long.csv": [
            f"note, {reversed_header},note",
            *(f"x,{make_csv_line(index)}{index % 200},y" for index in range(900)),
        ],
        "s2/Long.csv": [HEADER.lower(), make_csv_line(1), ""],
        "s3/twice.csv": [f"{HEADER},A".replace(",Y2", ""), make_csv_line(1)],
        "s3/headless.csv": [None, HEADER, make_csv_line(1)],
        "s3/bare.csv": [HEADER],
    }


def csv_lines() -> pa.Table:
    rows = [
        (name, int(name[1]), ORIGIN - pd.Timedelta(days=file_no // 2), line)
        for file_no, (name, lines) in enumerate(make_csv_files().items())
        for line in lines
    ]
    lines = pd.DataFrame(
        rows, columns=["file_name", "series_id", "delivered_at", "raw_line"]
    )
    return to_arrow_table(
        lines.assign(line_id=2 * lines.index - 100).sample(frac=1, random_state=1),
        schema.CSV_LINES_SCHEMA,
    )


def tree_splits(n_rows: int = 900) -> pa.Table:
    rng = np.random.default_rng(4)
    feature_names = [
        None,
        "sin96",
        "C_A_interact",
        "C_abs",
        *"ABCEGHJKLN",
        *(f"{x}_roll_mean" for x in "ABCEGHJKLN"),
    ]
    splits = pd.DataFrame(
        {
            "split_id": np.arange(n_rows),
            "model_name": rng.choice(
                ["deep_a", "Deep_A", "rare"], n_rows, p=[0.6, 0.39, 0.01]
            ),
            "fold_no": rng.integers(0, 2, n_rows),
            "target_name": rng.choice(["y1", "y2", "Y1"], n_rows),
            "feature_name": rng.choice(np.array(feature_names, dtype=object), n_rows),
            "gain": _inject_invalid_values(
                rng.choice([0, -1, 0.1, 0.2, 0.3], n_rows), rng, 0.05
            ),
        }
    )
    return to_arrow_table(add_duplicates(splits, 400), schema.TREE_SPLITS_SCHEMA)


def make_edge_case_tables() -> dict[str, pa.Table]:
    history = make_edge_case_history()
    catalog = pd.DataFrame(
        {
            "model_name": [
                "deep_a",
                "deep_b",
                "shallow_a",
                "shallow_b",
                "net_a",
                "",
                "unused",
            ],
            "model_family": [
                "deep",
                "deep",
                "shallow",
                "shallow",
                "net",
                "Net",
                "linear",
            ],
            "blend_weight": [3, np.nan, 0, np.inf, 0.5, -1, 1],
        }
    )
    return {
        "observations": make_observations_table(history, hot_copies=1_700),
        "forecasts": forecasts(history),
        "live_ticks": live_ticks(history),
        "csv_lines": csv_lines(),
        "tree_splits": tree_splits(),
        "model_catalog": to_arrow_table(catalog, schema.MODEL_CATALOG_SCHEMA),
    }
