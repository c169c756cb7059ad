"""DuckDB statements of what the jobs return, used as an independent check of the Spark plans.

Each constant is a complete query over the landed tables registered as views under their
names. They restate the definitions with plain SQL windows and joins — single-node,
unsegmented, deliberately unlike the Spark plans — and are never used to compute results.
Recurrences that SQL cannot state plainly (the switching schedule) and the pseudo-inverse of
turbulence have no statement here; tests check those against brute-force Python instead.
"""

from __future__ import annotations

_PRICES = ("open", "high", "low", "close", "volume", "trade_count", "vwap")
_NN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _PRICES)
_P = ", ".join(_PRICES)

MEMBERS = """members AS (
  SELECT DISTINCT basket, upper(trim(tic)) AS tic FROM basket_members WHERE upper(trim(tic)) <> ''
)"""

DEDUP = f"""dedup AS (
  SELECT basket, symbol, "timestamp", {_P} FROM (
    SELECT basket, symbol, "timestamp", {_NN},
      row_number() OVER (PARTITION BY basket, symbol, "timestamp" ORDER BY chunk_start, fetched_at DESC) AS rn
    FROM minute_bars
  ) WHERE rn = 1
)"""

SESSION = f"""rs AS (
  SELECT basket, symbol AS tic, timezone('America/New_York', "timestamp") AS exchange_time, {_P}
  FROM dedup
  WHERE CAST(timezone('America/New_York', "timestamp") AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'
)"""

GRID = """grid AS (
  SELECT d.basket,
    CAST(d.exchange_date AS TIMESTAMP) + INTERVAL 570 MINUTE + CAST(m.m AS INTEGER) * INTERVAL 1 MINUTE AS exchange_time,
    d.exchange_date, CAST(m.m AS INTEGER) AS minute_index
  FROM (SELECT DISTINCT basket, CAST(exchange_time AS DATE) AS exchange_date FROM rs) d, range(0, 391) m(m)
)"""

ALIGNED = """traded AS (
  SELECT DISTINCT rs.basket, rs.tic FROM rs JOIN members ON rs.basket = members.basket AND rs.tic = members.tic
),
aligned AS (
  SELECT g.basket, g.exchange_time, g.exchange_date, t.tic,
    r.open, r.high, r.low, r.close, r.volume, r.trade_count, r.vwap
  FROM grid g JOIN traded t ON g.basket = t.basket
  LEFT JOIN rs r ON r.basket = g.basket AND r.tic = t.tic AND r.exchange_time = g.exchange_time
)"""

_CARRY = ("open", "high", "low", "close", "vwap")
_FILLED = ",\n    ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER past, first_value({c} IGNORE NULLS) OVER whole) AS {c}" for c in _CARRY
)

PANEL = f"""panel AS (
  SELECT basket, exchange_time, exchange_date, tic,
    {_FILLED},
    coalesce(volume, 0) AS volume, coalesce(trade_count, 0) AS trade_count
  FROM aligned
  WINDOW past AS (PARTITION BY basket, tic ORDER BY exchange_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY basket, tic ORDER BY exchange_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""

DOLLAR = """dollar AS (
  SELECT basket, exchange_time, exchange_date, coalesce(sum(vwap * volume), 0) AS dollar
  FROM panel GROUP BY basket, exchange_time, exchange_date
)"""

THRESHOLDS = """day_totals AS (
  SELECT basket, exchange_date, sum(dollar) AS total FROM dollar GROUP BY basket, exchange_date
),
thresholds_all AS (
  SELECT d.basket, CAST(coalesce(max(r.num_bars_per_day), 10) AS INTEGER) AS num_bars_per_day,
    count(*) AS days, floor(avg(d.total) / coalesce(max(r.num_bars_per_day), 10)) AS threshold
  FROM day_totals d LEFT JOIN basket_requests r ON r.basket = d.basket
  GROUP BY d.basket
),
thresholds AS (SELECT * FROM thresholds_all WHERE threshold > 0)"""

IDS = """bar_id_rows AS (
  SELECT d.basket, d.exchange_time, t.threshold,
    sum(d.dollar) OVER (PARTITION BY d.basket ORDER BY d.exchange_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM dollar d JOIN thresholds t ON d.basket = t.basket
),
ids AS (SELECT basket, exchange_time, running, CAST(floor(running / threshold) AS BIGINT) AS bar_id FROM bar_id_rows)"""

CELLS = """cells AS (
  SELECT p.*, i.bar_id FROM panel p JOIN ids i ON p.basket = i.basket AND p.exchange_time = i.exchange_time
)"""

BARS = """bars AS (
  SELECT basket, bar_id, tic, min(exchange_time) AS start_time, max(exchange_time) AS end_time,
    count(*) AS duration, arg_min(open, exchange_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, exchange_time) AS close, sum(volume) AS volume, sum(trade_count) AS trade_count,
    avg(CASE WHEN trade_count > 0 THEN volume / trade_count END) AS avg_tick_size,
    CASE WHEN sum(volume) <> 0 THEN sum(vwap * volume) / sum(volume) END AS vwap
  FROM cells GROUP BY basket, bar_id, tic
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_MINUTE_CHAIN = (MEMBERS, DEDUP, SESSION, GRID, ALIGNED, PANEL)
_BAR_CHAIN = (*_MINUTE_CHAIN, DOLLAR, THRESHOLDS, IDS, CELLS)

CHUNK_DEDUP_SQL = _with(DEDUP) + f'SELECT basket, symbol, "timestamp", {_P} FROM dedup'

READ_MINUTE_BARS_SQL = _with(MEMBERS) + f"""SELECT b.basket, b.symbol AS tic, b."timestamp", {", ".join("CASE WHEN isnan(b." + c + ") THEN NULL ELSE b." + c + " END AS " + c for c in _PRICES)}
FROM minute_bars b JOIN members m ON b.basket = m.basket AND b.symbol = m.tic
WHERE b."timestamp" >= TIMESTAMPTZ '2025-02-15 00:00:00+00' AND b."timestamp" < TIMESTAMPTZ '2025-03-10 00:00:00+00'"""

EXCHANGE_TIME_SQL = """SELECT basket, symbol, "timestamp", timezone('America/New_York', "timestamp") AS exchange_time,
  CAST(timezone('America/New_York', "timestamp") AS DATE) AS exchange_date
FROM minute_bars"""

REGULAR_SESSION_ROWS_SQL = _with(DEDUP, SESSION) + f"SELECT basket, tic, exchange_time, {_P} FROM rs"

SESSION_GRID_SQL = _with(DEDUP, SESSION, GRID) + "SELECT basket, exchange_time, exchange_date, minute_index FROM grid"

ALIGN_TO_GRID_SQL = _with(MEMBERS, DEDUP, SESSION, GRID, ALIGNED) + f"SELECT basket, exchange_time, tic, {_P} FROM aligned"

CLEAN_MINUTE_PANEL_SQL = _with(*_MINUTE_CHAIN) + f"SELECT basket, exchange_time, tic, {_P} FROM panel"

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT basket, tic, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM audit_rows GROUP BY basket, tic"
    for c in _PRICES
)
NULL_AUDIT_SQL = _with(MEMBERS, DEDUP, SESSION, GRID, ALIGNED) + f""", audit_rows AS (
  SELECT basket, tic, {_P} FROM aligned
  UNION ALL
  SELECT g.basket, m.tic, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM grid g JOIN members m ON g.basket = m.basket
  WHERE NOT EXISTS (SELECT 1 FROM traded t WHERE t.basket = m.basket AND t.tic = m.tic)
)
SELECT basket, tic, column_name, CAST(nulls AS BIGINT) AS nulls FROM ({_NULL_COUNTS}) WHERE nulls > 0"""

_DIFFERS = " OR ".join(f"f.{c} IS DISTINCT FROM l.{c}" for c in _PRICES)

LANDING_REVISION_AUDIT_SQL = f"""WITH b AS (SELECT basket, chunk_start, fetched_at, symbol, "timestamp", {_NN} FROM minute_bars),
f AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY basket, chunk_start, symbol, "timestamp" ORDER BY fetched_at) = 1),
l AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY basket, symbol, "timestamp" ORDER BY fetched_at DESC, chunk_start DESC) = 1)
SELECT f.basket, f.chunk_start, f.symbol, count(*) AS minutes,
  count(*) FILTER (WHERE l.fetched_at > f.fetched_at) AS relanded,
  count(*) FILTER (WHERE l.fetched_at > f.fetched_at AND ({_DIFFERS})) AS revised,
  CASE WHEN count(*) FILTER (WHERE l.fetched_at > f.fetched_at AND f.close = 0) = 0
    THEN avg(l.close / nullif(f.close, 0)) FILTER (WHERE l.fetched_at > f.fetched_at) END AS close_ratio
FROM f JOIN l ON l.basket = f.basket AND l.symbol = f.symbol AND l."timestamp" = f."timestamp"
GROUP BY f.basket, f.chunk_start, f.symbol"""

MINUTE_MEASURES_SQL = _with(*_MINUTE_CHAIN) + """SELECT basket, exchange_time, tic,
  vwap * volume AS vol_price,
  CASE WHEN trade_count <> 0 THEN volume / trade_count END AS tick_size,
  close * volume AS dollar_vol,
  CASE WHEN open <> 0 THEN close / open - 1 END AS ret,
  (close - open) / (high - low + 0.00001) AS price_pressure
FROM panel"""

BASKET_DOLLAR_SQL = _with(*_MINUTE_CHAIN, DOLLAR) + "SELECT basket, exchange_time, dollar FROM dollar"

BAR_THRESHOLD_SQL = _with(*_MINUTE_CHAIN, DOLLAR, THRESHOLDS) + (
    "SELECT basket, num_bars_per_day, CAST(days AS BIGINT) AS days, CAST(threshold AS DOUBLE) AS threshold FROM thresholds"
)

BAR_IDS_SQL = _with(*_MINUTE_CHAIN, DOLLAR, THRESHOLDS, IDS) + "SELECT basket, exchange_time, running, bar_id FROM ids"

AGGREGATE_BARS_SQL = _with(*_BAR_CHAIN, BARS) + """SELECT basket, bar_id, tic, start_time, end_time,
  CAST(duration AS BIGINT) AS duration, open, high, low, close, volume, trade_count, avg_tick_size, vwap FROM bars"""

_TRAINING_THRESHOLDS = """thresholds AS (
  SELECT basket, floor(avg(total) / max(n)) AS threshold FROM (
    SELECT d.basket, d.exchange_date, sum(d.dollar) AS total, coalesce(max(r.num_bars_per_day), 10) AS n
    FROM dollar d JOIN basket_requests r ON r.basket = d.basket AND r.kind = 'minute'
    WHERE strftime(d.exchange_date, '%Y-%m-%d') < r.end_date[:7] || '-01' GROUP BY d.basket, d.exchange_date
  ) GROUP BY basket HAVING floor(avg(total) / max(n)) > 0
)"""

INCREMENTAL_DOLLAR_BARS_SQL = _with(*_MINUTE_CHAIN, DOLLAR, _TRAINING_THRESHOLDS, IDS, CELLS, BARS) + """SELECT
  basket, bar_id, tic, start_time, end_time,
  CAST(duration AS BIGINT) AS duration, open, high, low, close, volume, trade_count, avg_tick_size, vwap FROM bars"""

BAR_SAMPLING_COMPARISON_SQL = _with(*_MINUTE_CHAIN, DOLLAR, THRESHOLDS, IDS) + """, minutes AS (
  SELECT i.basket, 'dollar' AS scheme, i.exchange_time, i.bar_id AS bar, d.dollar
  FROM ids i JOIN dollar d ON d.basket = i.basket AND d.exchange_time = i.exchange_time
  UNION ALL
  SELECT d.basket, 'clock', d.exchange_time,
    (d.exchange_date - DATE '1970-01-01') * t.num_bars_per_day + g.minute_index * t.num_bars_per_day // 391, d.dollar
  FROM dollar d JOIN thresholds t ON t.basket = d.basket JOIN grid g ON g.basket = d.basket AND g.exchange_time = d.exchange_time
),
made AS (SELECT basket, scheme, bar, sum(dollar) AS value, max(exchange_time) AS last FROM minutes GROUP BY ALL),
moves AS (
  SELECT m.basket, scheme, tic, bar, close / nullif(lag(close) OVER w, 0) - 1 AS ret
  FROM made m JOIN panel p ON p.basket = m.basket AND p.exchange_time = m.last
  WINDOW w AS (PARTITION BY m.basket, scheme, tic ORDER BY bar)
),
pairs AS (SELECT *, lag(ret) OVER (PARTITION BY basket, scheme, tic ORDER BY bar) AS before FROM moves),
shape AS (
  SELECT basket, scheme, kurtosis_pop(ret) AS kurtosis, corr(ret, before) AS autocorrelation FROM pairs GROUP BY ALL
)
SELECT v.basket, v.scheme, v.bars, v.value_cv, s.kurtosis, CASE WHEN isfinite(s.autocorrelation) THEN s.autocorrelation END AS autocorrelation
FROM (SELECT basket, scheme, count(*) AS bars, stddev_samp(value) / avg(value) AS value_cv FROM made GROUP BY ALL) v
JOIN shape s ON s.basket = v.basket AND s.scheme = v.scheme"""


def _bars_of_landing(direction: str) -> str:
    chosen = DEDUP.replace("ORDER BY chunk_start, fetched_at DESC", f"ORDER BY fetched_at {direction}, chunk_start {direction}")
    return _with(*(chosen if part is DEDUP else part for part in _BAR_CHAIN), BARS) + "SELECT * FROM bars"


_BAR_CHANGED = " OR ".join(
    [f"o.{c} IS DISTINCT FROM n.{c}" for c in ("start_time", "end_time")]
    + [
        f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR coalesce(abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false)"
        for c in ("open", "high", "low", "close", "volume", "trade_count", "avg_tick_size", "vwap")
    ]
)
BAR_REVISION_COMPARISON_SQL = f"""SELECT basket, bar_id, tic,
  CASE WHEN n.end_time IS NULL THEN 'removed' WHEN o.end_time IS NULL THEN 'added' WHEN {_BAR_CHANGED} THEN 'changed' ELSE 'same' END AS status,
  o.end_time AS first_end, n.end_time AS revised_end, o.close AS first_close, n.close AS revised_close
FROM ({_bars_of_landing("ASC")}) o FULL JOIN ({_bars_of_landing("DESC")}) n USING (basket, bar_id, tic)"""

PARTICIPATION_RATE_SQL = _with(*_BAR_CHAIN) + """SELECT basket, exchange_time, tic, bar_id, close * volume AS dollar_vol,
  close * volume / nullif(sum(close * volume) OVER (PARTITION BY basket, bar_id), 0) AS rate
FROM cells"""

BAR_HHI_SQL = _with(*_BAR_CHAIN) + """SELECT basket, bar_id,
  CASE WHEN sum(close * volume) = 0 THEN 0.0 ELSE sum((close * volume) * (close * volume)) / (sum(close * volume) * sum(close * volume)) END AS hhi
FROM cells GROUP BY basket, bar_id"""

BAR_CS_VOL_SQL = _with(*_BAR_CHAIN) + """SELECT basket, bar_id,
  stddev_samp(CASE WHEN open <> 0 THEN close / open - 1 END) AS cs_vol
FROM cells GROUP BY basket, bar_id"""

BAR_IMBALANCE_SQL = _with(*_BAR_CHAIN) + """SELECT basket, bar_id,
  CASE WHEN sum(close * volume) = 0 THEN 0.0
       ELSE sum((close - open) / (high - low + 0.00001) * close * volume) / sum(close * volume) END AS agg_imbalance
FROM cells GROUP BY basket, bar_id"""

TIME_EMBEDDING_SQL = _with(*_BAR_CHAIN, BARS) + """SELECT basket, bar_id, tic,
  sin(2 * pi() * (cum % 390) / 390) AS time_sin, cos(2 * pi() * (cum % 390) / 390) AS time_cos
FROM (SELECT *, sum(duration) OVER (PARTITION BY basket, tic ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM bars)"""

DAY_EMBEDDING_SQL = _with(*_BAR_CHAIN, BARS) + """SELECT basket, bar_id, tic,
  sin(2 * pi() * (isodow(end_time) - 1) / 5) AS day_sin, cos(2 * pi() * (isodow(end_time) - 1) / 5) AS day_cos,
  strftime(end_time, '%Y-%m-%d %H:%M:%S') AS date
FROM bars"""

STEP_INDEX_SQL = _with(*_BAR_CHAIN, BARS) + """SELECT basket, bar_id, tic, date,
  CAST(dense_rank() OVER (PARTITION BY basket ORDER BY date) - 1 AS BIGINT) AS step
FROM (SELECT *, strftime(end_time, '%Y-%m-%d %H:%M:%S') AS date FROM bars)"""

# ---------------------------------------------------------------- daily bars

UNIQUE_DAILY = "u AS (SELECT DISTINCT * FROM daily_bars)"

UNIVERSE = """umembers AS (
  SELECT DISTINCT m.basket, upper(trim(m.tic)) AS tic, r.start_date, r.end_date
  FROM basket_members m JOIN basket_requests r ON r.basket = m.basket AND r.kind = 'daily'
),
uni AS (
  SELECT um.basket, u.* FROM u JOIN umembers um ON u.tic = um.tic
  WHERE strftime(u.date, '%Y-%m-%d') >= um.start_date AND strftime(u.date, '%Y-%m-%d') < um.end_date
)"""


def _shifted(fn: str, alias: str) -> str:
    return _with(UNIQUE_DAILY) + (
        f"SELECT tic, date, {fn}(close) OVER (PARTITION BY tic ORDER BY date "
        f"ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS {alias} FROM u"
    )


ROLLING_CLOSE_MIN_SQL = _shifted("min", "close_min")
ROLLING_CLOSE_MAX_SQL = _shifted("max", "close_max")
ROLLING_CLOSE_MEAN_SQL = _shifted("avg", "close_mean")

CLOSE_SMA_SQL = _with(UNIQUE_DAILY) + """SELECT tic, date,
  avg(close) OVER (PARTITION BY tic ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS close_30_sma,
  avg(close) OVER (PARTITION BY tic ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS close_60_sma
FROM u"""

BOLLINGER_BANDS_SQL = _with(UNIQUE_DAILY) + """SELECT tic, date, m + 2 * s AS boll_ub, m - 2 * s AS boll_lb FROM (
  SELECT tic, date,
    avg(close) OVER w AS m, stddev_samp(close) OVER w AS s
  FROM u WINDOW w AS (PARTITION BY tic ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""

CCI_30_SQL = _with(UNIQUE_DAILY) + """SELECT tic, date,
  CASE WHEN mad <> 0 THEN (tp - m) / (0.015 * mad) END AS cci_30
FROM (
  SELECT tic, date, tp, m, list_avg(list_transform(frame, lambda x: abs(x - m))) AS mad FROM (
    SELECT tic, date, (high + low + close) / 3 AS tp,
      avg((high + low + close) / 3) OVER w AS m, list((high + low + close) / 3) OVER w AS frame
    FROM u WINDOW w AS (PARTITION BY tic ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
  )
)"""

# ewm(x, a)[t] = sum_k (1-a)^k x[t-k] / sum_k (1-a)^k, written as a weighted self-join
_SERIES = """s AS (
  SELECT tic, date, high, low, close, row_number() OVER (PARTITION BY tic ORDER BY date) AS n,
    close - coalesce(lag(close) OVER (PARTITION BY tic ORDER BY date), close) AS d,
    high - coalesce(lag(high) OVER (PARTITION BY tic ORDER BY date), high) AS up,
    coalesce(lag(low) OVER (PARTITION BY tic ORDER BY date), low) - low AS down
  FROM u
),
pairs AS (SELECT a.tic, a.date, a.n AS t, b.n AS j, b.close, b.d, b.up, b.down FROM s a JOIN s b ON a.tic = b.tic AND b.n <= a.n)"""


def _ewm(expr: str, alpha: str) -> str:
    return f"sum(pow(1 - ({alpha}), t - j) * ({expr})) / sum(pow(1 - ({alpha}), t - j))"


MACD_SQL = _with(UNIQUE_DAILY, _SERIES) + f"""SELECT tic, date, {_ewm('close', '2.0/13')} - {_ewm('close', '2.0/27')} AS macd
FROM pairs GROUP BY tic, date"""

RSI_30_SQL = _with(UNIQUE_DAILY, _SERIES) + f"""SELECT tic, date, CASE WHEN uu + ll <> 0 THEN 100 * uu / (uu + ll) END AS rsi_30 FROM (
  SELECT tic, date, {_ewm('greatest(d, 0)', '1.0/30')} AS uu, {_ewm('greatest(-d, 0)', '1.0/30')} AS ll
  FROM pairs GROUP BY tic, date
)"""

DX_30_SQL = _with(UNIQUE_DAILY, _SERIES) + f"""SELECT tic, date, CASE WHEN p + m <> 0 THEN 100 * abs(p - m) / (p + m) END AS dx_30 FROM (
  SELECT tic, date,
    {_ewm('CASE WHEN up > down AND up > 0 THEN up ELSE 0 END', '1.0/30')} AS p,
    {_ewm('CASE WHEN down > up AND down > 0 THEN down ELSE 0 END', '1.0/30')} AS m
  FROM pairs GROUP BY tic, date
)"""

DATASET_PROFILE_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows, CAST(8 AS BIGINT) AS columns,
  CAST(count(DISTINCT tic) AS BIGINT) AS tickers, CAST(count(DISTINCT date) AS BIGINT) AS dates,
  min(date) AS first_date, max(date) AS last_date,
  CAST(count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE tic IS NULL)
    + count(*) FILTER (WHERE open IS NULL OR isnan(open)) + count(*) FILTER (WHERE high IS NULL OR isnan(high))
    + count(*) FILTER (WHERE low IS NULL OR isnan(low)) + count(*) FILTER (WHERE close IS NULL OR isnan(close))
    + count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) + count(*) FILTER (WHERE volume IS NULL OR isnan(volume))
    AS BIGINT) AS null_cells
FROM daily_bars"""

PANEL_HEAD_TAIL_SQL = _with(UNIQUE_DAILY) + """SELECT * FROM (
  SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY date, tic) AS INTEGER) AS rank, date, tic, close
  FROM (SELECT * FROM u ORDER BY date, tic LIMIT 5)
  UNION ALL
  SELECT 'tail' AS part, CAST(row_number() OVER (ORDER BY date, tic) AS INTEGER) AS rank, date, tic, close
  FROM (SELECT * FROM u ORDER BY date DESC, tic DESC LIMIT 5)
)"""

READ_DAILY_BARS_SQL = """WITH umembers AS (
  SELECT DISTINCT m.basket, upper(trim(m.tic)) AS tic, r.start_date, r.end_date
  FROM basket_members m JOIN basket_requests r ON r.basket = m.basket AND r.kind = 'daily'
)
SELECT um.basket, d.date, d.tic, d.open, d.high, d.low, d.close, d.adj_close, d.volume
FROM daily_bars d JOIN umembers um ON d.tic = um.tic
WHERE strftime(d.date, '%Y-%m-%d') >= um.start_date AND strftime(d.date, '%Y-%m-%d') < um.end_date"""

ATTACH_VIX_SQL = _with(UNIQUE_DAILY, UNIVERSE) + """, v AS (
  SELECT date, value FROM market_series WHERE series = 'vix' AND value IS NOT NULL AND NOT isnan(value)
)
SELECT uni.basket, uni.date, uni.tic,
  coalesce(
    (SELECT value FROM v WHERE v.date <= uni.date ORDER BY v.date DESC LIMIT 1),
    (SELECT value FROM v WHERE v.date > uni.date ORDER BY v.date LIMIT 1)
  ) AS vix
FROM uni"""

DENSIFY = """dense AS (
  SELECT d.basket, d.date, t.tic,
    coalesce(x.open, 0) AS open, coalesce(x.high, 0) AS high, coalesce(x.low, 0) AS low,
    coalesce(x.close, 0) AS close, coalesce(x.volume, 0) AS volume
  FROM (SELECT DISTINCT basket, date FROM uni) d
  JOIN (SELECT DISTINCT basket, tic FROM uni) t ON d.basket = t.basket
  LEFT JOIN uni x ON x.basket = d.basket AND x.date = d.date AND x.tic = t.tic
)"""

DENSIFY_DAILY_PANEL_SQL = _with(UNIQUE_DAILY, UNIVERSE, DENSIFY) + "SELECT basket, date, tic, open, high, low, close, volume FROM dense"

TRAIN_TEST_SPLIT_SQL = _with(UNIQUE_DAILY, UNIVERSE, DENSIFY) + """SELECT basket,
  CAST(dense_rank() OVER (PARTITION BY basket ORDER BY date) - 1 AS BIGINT) AS step, date, tic, close
FROM dense WHERE strftime(date, '%Y-%m-%d') >= '2022-09-01' AND strftime(date, '%Y-%m-%d') < '2023-02-31'"""

# ---------------------------------------------------------------- backtest runs

RUNS = """files AS (
  SELECT path, count(*) AS points, count(account_value) AS n_values FROM run_equity GROUP BY path
),
flags AS (
  SELECT *, (SELECT bool_or(path LIKE '%/results/results.csv') FROM files) AS any_preferred,
    regexp_replace(path, '/[^/]*$', '') AS parent FROM files
),
runs AS (
  SELECT path,
    CASE WHEN parent LIKE '%/results' THEN regexp_replace(parent, '/results$', '') ELSE parent END AS exp_dir,
    CAST(points AS BIGINT) AS points,
    (CASE WHEN any_preferred THEN path LIKE '%/results/results.csv'
          ELSE split_part(path, '/', -1) = 'results.csv' END) AND n_values > 0 AS chosen
  FROM flags
),
pts AS (SELECT e.* FROM run_equity e JOIN runs r ON e.path = r.path WHERE r.chosen)"""

DISCOVER_EQUITY_RUNS_SQL = _with(RUNS) + "SELECT path, exp_dir, points, chosen FROM runs"

LABELS = """parts AS (SELECT path, exp_dir, string_split(exp_dir, '/') AS p FROM runs WHERE chosen),
depths AS (SELECT parts.*, k.k FROM parts, range(1, (SELECT max(len(p)) FROM parts) + 1) k(k)),
suffixes AS (
  SELECT path, exp_dir, len(p) AS depth, k,
    array_to_string(p[len(p) - least(k, len(p)) + 1:], '/') AS suffix FROM depths
),
counted AS (SELECT *, count(*) OVER (PARTITION BY k, suffix) AS n FROM suffixes),
labels AS (
  SELECT p.path, coalesce(
    (SELECT arg_min(c.suffix, c.k) FROM counted c WHERE c.path = p.path AND c.k < c.depth AND c.n = 1),
    p.exp_dir) AS label
  FROM parts p
)"""

RUN_LABELS_SQL = _with(RUNS, LABELS) + "SELECT path, label FROM labels"

PROGRESS_AXIS_SQL = _with(RUNS) + """SELECT path, line,
  coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%d')) AS x_date,
  CASE WHEN count(*) OVER (PARTITION BY path) > 1
       THEN (row_number() OVER (PARTITION BY path ORDER BY line) - 1) / (count(*) OVER (PARTITION BY path) - 1)
       ELSE 0.0 END AS x_frac
FROM pts"""

_CUM = """cum AS (
  SELECT path, line,
    ((CASE WHEN isnan(account_value) THEN NULL ELSE account_value END) / nullif(first_value((CASE WHEN isnan(account_value) THEN NULL ELSE account_value END)) OVER (PARTITION BY path ORDER BY line), 0) - 1) * 100 AS cum_return,
    ((CASE WHEN isnan(account_value) THEN NULL ELSE account_value END) / nullif(max((CASE WHEN isnan(account_value) THEN NULL ELSE account_value END)) OVER (PARTITION BY path ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1) * 100 AS drawdown
  FROM pts
)"""

CUMULATIVE_RETURN_SQL = _with(RUNS, _CUM) + "SELECT path, line, cum_return FROM cum"

DRAWDOWN_SQL = _with(RUNS, _CUM) + "SELECT path, line, drawdown FROM cum"

BACKTEST_RUN_COMPARISON_SQL = _with(RUNS, LABELS, _CUM) + """SELECT c.path, l.label,
  arg_max(c.cum_return, c.line) AS final_return, min(c.drawdown) AS max_drawdown, CAST(count(*) AS BIGINT) AS points
FROM cum c JOIN labels l ON c.path = l.path GROUP BY c.path, l.label"""

_VALUES = """v AS (
  SELECT path, line, account_value FROM run_equity WHERE account_value IS NOT NULL AND NOT isnan(account_value)
)"""
_STATISTICS = """r AS (
  SELECT path, line, account_value,
    account_value / nullif(lag(account_value) OVER (PARTITION BY path ORDER BY line), 0) - 1 AS r,
    account_value / nullif(max(account_value) OVER (PARTITION BY path ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS dd
  FROM v
),
g AS (
  SELECT path, arg_min(account_value, line) AS first, arg_max(account_value, line) AS last,
    count(r) AS n, avg(r) AS mean_r, stddev_samp(r) AS sd, min(dd) AS max_drawdown
  FROM r GROUP BY path
),
stats AS (
  SELECT path, last / nullif(first, 0) - 1 AS cumulative_return,
    CASE WHEN n > 0 THEN pow(last / nullif(first, 0), 252.0 / n) - 1 END AS annual_return,
    sd * sqrt(252) AS annual_volatility,
    CASE WHEN n >= 2 AND sd <> 0 THEN mean_r / sd * sqrt(252) END AS sharpe,
    max_drawdown
  FROM g
)"""

BACKTEST_PERFORMANCE_REPORT_SQL = _with(_VALUES, _STATISTICS) + "SELECT * FROM stats"

BACKTEST_COMPARISON_CURVES_SQL = f"""SELECT path, line, label, x_date, x_frac, cum_return, drawdown
FROM ({PROGRESS_AXIS_SQL}) JOIN ({CUMULATIVE_RETURN_SQL}) USING (path, line)
JOIN ({DRAWDOWN_SQL}) USING (path, line) JOIN ({RUN_LABELS_SQL}) USING (path)"""

EXPERIMENT_OVERVIEW_SQL = f"""WITH b AS (
  SELECT exp_dir, final_return, c.max_drawdown, sharpe
  FROM ({DISCOVER_EQUITY_RUNS_SQL}) d JOIN ({BACKTEST_RUN_COMPARISON_SQL}) c USING (path)
  LEFT JOIN ({BACKTEST_PERFORMANCE_REPORT_SQL}) s USING (path)
),
logs AS (
  SELECT path, max(time_total_timesteps) AS steps,
    arg_max(train_reward_mean, "row") FILTER (WHERE NOT isnan(train_reward_mean)) AS reward
  FROM train_progress GROUP BY path
),
t AS (
  SELECT array_to_string(string_split(path, '/')[:-4], '/') AS exp_dir, count(*) AS training_runs,
    CAST(sum(steps) AS BIGINT) AS timesteps, avg(reward) AS reward_mean
  FROM logs GROUP BY 1
)
SELECT exp_dir, final_return, max_drawdown, sharpe, coalesce(training_runs, 0) AS training_runs, timesteps, reward_mean
FROM b FULL JOIN t USING (exp_dir)"""

_METRICS = ("reward_mean", "loss", "value_loss", "entropy_loss", "approx_kl", "explained_variance")
_LONG = " UNION ALL ".join(
    f"SELECT path, \"row\", time_total_timesteps, 'train/{m}' AS metric, (CASE WHEN isnan(train_{m}) THEN NULL ELSE train_{m} END) AS value FROM train_progress"
    for m in _METRICS
)
METRIC_LOG_LONG_SQL = f"""SELECT path, "row",
  split_part(path, '/', -4) || '/' || split_part(path, '/', -2) AS label,
  CAST(time_total_timesteps AS BIGINT) AS timesteps, metric, value
FROM ({_LONG}) WHERE value IS NOT NULL"""

TRAINING_LOG_CURVES_SQL = f"""SELECT path, label, metric, timesteps,
  avg(value) OVER (PARTITION BY path, metric ORDER BY timesteps, "row" ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS smoothed
FROM ({METRIC_LOG_LONG_SQL})"""

LEDGER_VALUATION_SQL = """WITH u AS (SELECT DISTINCT date, tic, close FROM daily_bars),
steps AS (SELECT DISTINCT run, step, date FROM trade_fills),
tics AS (SELECT DISTINCT run, tic FROM trade_fills),
grid AS (
  SELECT s.run, s.step, s.date, t.tic, f.shares AS fill,
    sum(coalesce(f.shares, 0)) OVER (PARTITION BY s.run, t.tic ORDER BY s.step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
  FROM steps s JOIN tics t ON s.run = t.run
  LEFT JOIN trade_fills f ON f.run = s.run AND f.step = s.step AND f.tic = t.tic
),
priced AS (
  SELECT g.*, (SELECT u.close FROM u WHERE u.tic = g.tic AND u.date <= g.date ORDER BY u.date DESC LIMIT 1) AS price
  FROM grid g
),
per_step AS (
  SELECT run, step, date,
    sum(CASE WHEN fill IS NOT NULL THEN fill * price + 0.001 * abs(fill * price) END) AS flow,
    count(*) FILTER (WHERE fill IS NOT NULL AND price IS NULL) AS flow_missing,
    sum(CASE WHEN held <> 0 THEN held * price END) AS value,
    count(*) FILTER (WHERE held <> 0 AND price IS NULL) AS value_missing
  FROM priced GROUP BY run, step, date
),
valued AS (
  SELECT run, step, date,
    CASE WHEN sum(flow_missing) OVER w = 0 THEN 1000000 - sum(coalesce(flow, 0)) OVER w END AS cash, value, value_missing
  FROM per_step WINDOW w AS (PARTITION BY run ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
acct AS (SELECT run, step, date, cash, CASE WHEN value_missing = 0 THEN cash + coalesce(value, 0) END AS account_value FROM valued)
SELECT run, step, date, cash, account_value,
  (account_value - lag(account_value) OVER (PARTITION BY run ORDER BY step)) * 0.0001 AS reward
FROM acct"""

BACKTEST_INDEX_COMPARISON_SQL = """WITH u AS (SELECT DISTINCT date, tic, close FROM daily_bars),
spans AS (SELECT run, min(date) AS first, max(date) AS last FROM trade_fills GROUP BY run),
tics AS (SELECT DISTINCT run, tic FROM trade_fills),
days AS (
  SELECT run, date FROM trade_fills
  UNION SELECT t.run, u.date FROM tics t JOIN spans s ON s.run = t.run JOIN u ON u.tic = t.tic AND u.date BETWEEN s.first AND s.last
),
cells AS (
  SELECT d.run, d.date, t.tic, p.close AS price,
    (SELECT coalesce(sum(f.shares), 0) FROM trade_fills f WHERE f.run = d.run AND f.tic = t.tic AND f.date <= d.date) AS held
  FROM days d JOIN tics t ON t.run = d.run ASOF LEFT JOIN u p ON p.tic = t.tic AND p.date <= d.date
),
paid AS (
  SELECT f.run, f.date, sum(f.shares * p.close + 0.001 * abs(f.shares * p.close)) AS flow,
    count(*) - count(p.close) AS missing
  FROM trade_fills f ASOF LEFT JOIN u p ON p.tic = f.tic AND p.date <= f.date GROUP BY f.run, f.date
),
strategy AS (
  SELECT c.run, c.date, CASE WHEN count(*) FILTER (WHERE held <> 0 AND price IS NULL) = 0
      AND (SELECT sum(missing) FROM paid p WHERE p.run = c.run AND p.date <= c.date) = 0
    THEN 1000000 - (SELECT sum(flow) FROM paid p WHERE p.run = c.run AND p.date <= c.date)
      + coalesce(sum(CASE WHEN held <> 0 THEN held * price END), 0) END AS value
  FROM cells c GROUP BY c.run, c.date
),
first_day AS (SELECT c.run, c.tic FROM cells c JOIN spans s ON s.run = c.run AND s.first = c.date WHERE c.price IS NOT NULL),
index_value AS (SELECT run, date, sum(price) AS value FROM cells JOIN first_day USING (run, tic) GROUP BY run, date),
v AS (
  SELECT 'strategy ' || run AS path, date AS line, value AS account_value FROM strategy WHERE value IS NOT NULL
  UNION ALL SELECT 'index ' || run, date, value FROM index_value WHERE value IS NOT NULL
),
""" + _STATISTICS + """
SELECT d.run, d.days, s.cumulative_return AS strategy_return, i.cumulative_return AS index_return,
  s.cumulative_return - i.cumulative_return AS excess_return, s.sharpe AS strategy_sharpe, i.sharpe AS index_sharpe,
  s.max_drawdown AS strategy_max_drawdown, i.max_drawdown AS index_max_drawdown
FROM (SELECT run, count(*) AS days FROM days GROUP BY run) d
LEFT JOIN stats s ON s.path = 'strategy ' || d.run LEFT JOIN stats i ON i.path = 'index ' || d.run"""

BACKTEST_GAIN_ATTRIBUTION_SQL = """WITH u AS (SELECT DISTINCT date, tic, close FROM daily_bars WHERE close IS NOT NULL),
paid AS (SELECT f.*, p.close AS price FROM trade_fills f ASOF LEFT JOIN u p ON p.tic = f.tic AND p.date <= f.date),
months AS (
  SELECT run, last, unnest(generate_series(date_trunc('month', first), date_trunc('month', last), INTERVAL 1 MONTH)) AS start
  FROM (SELECT run, min(date) AS first, max(date) AS last FROM trade_fills GROUP BY run)
),
cells AS (
  SELECT m.run, t.tic, strftime(m.start, '%Y-%m') AS month, least(last_day(m.start), m.last) AS day
  FROM months m JOIN (SELECT DISTINCT run, tic FROM trade_fills) t ON t.run = m.run
),
valued AS (
  SELECT c.*, p.close AS price,
    (SELECT coalesce(sum(f.shares), 0) FROM paid f WHERE f.run = c.run AND f.tic = c.tic AND f.date <= c.day) AS holding
  FROM cells c ASOF LEFT JOIN u p ON p.tic = c.tic AND p.date <= c.day
),
flows AS (
  SELECT run, tic, strftime(date, '%Y-%m') AS month, count(*) = count(price) AS complete,
    sum(abs(shares * price)) AS traded, sum(shares * price) AS bought
  FROM paid GROUP BY ALL
),
worths AS (
  SELECT v.run, v.month, v.tic, v.holding, CASE WHEN v.holding = 0 THEN 0 ELSE v.holding * v.price END AS worth,
    CASE WHEN f.run IS NULL THEN 0 WHEN f.complete THEN f.traded END AS traded,
    CASE WHEN f.run IS NULL THEN 0 WHEN f.complete THEN f.bought END AS bought
  FROM valued v LEFT JOIN flows f ON f.run = v.run AND f.tic = v.tic AND f.month = v.month
)
SELECT run, month, tic, traded, 0.001 * traded AS cost, holding,
  worth - lag(worth, 1, 0) OVER (PARTITION BY run, tic ORDER BY month) - bought - 0.001 * traded AS gain
FROM worths"""

# ---------------------------------------------------------------- switching

CURVES = "w AS (SELECT DISTINCT ensemble_id, candidate, step, account_value FROM switch_curves)"

TRAILING_REWARD_SQL = _with(CURVES) + """SELECT w.ensemble_id, w.candidate, w.step, CAST(k.k AS INTEGER) AS interval,
  w.account_value - p.account_value AS reward
FROM w CROSS JOIN (VALUES (2), (5), (7)) k(k)
LEFT JOIN w p ON p.ensemble_id = w.ensemble_id AND p.candidate = w.candidate AND p.step = w.step - k.k"""

SWITCH_SCORES_SQL = _with(CURVES) + """, s AS (
  SELECT w.ensemble_id, w.step, w.candidate,
    0.3 * (w.account_value - p.account_value) / 5 + 0.7 * w.account_value AS score
  FROM w JOIN w p ON p.ensemble_id = w.ensemble_id AND p.candidate = w.candidate AND p.step = w.step - 5
  WHERE w.step >= 5
)
SELECT ensemble_id, step, candidate, score,
  row_number() OVER (PARTITION BY ensemble_id, step ORDER BY score DESC, candidate) = 1 AS leader
FROM s"""

BEST_WINDOW_SQL = _with(CURVES) + """, t AS (
  SELECT w.ensemble_id, w.step, k.k AS win, k.pos, sum(w.account_value - p.account_value) AS total
  FROM w CROSS JOIN (VALUES (2, 0), (5, 1), (7, 2)) k(k, pos)
  JOIN w p ON p.ensemble_id = w.ensemble_id AND p.candidate = w.candidate AND p.step = w.step - k.k
  WHERE w.step >= 7
  GROUP BY w.ensemble_id, w.step, k.k, k.pos
)
SELECT ensemble_id, step, CAST(arg_max(win, (total, -pos)) AS INTEGER) AS best_window, max(total) AS best_total
FROM t GROUP BY ensemble_id, step"""

SPARSE_ACTION_SQL = """WITH j AS (
  SELECT a.ensemble_id, a.candidate, a.step, a.tic, a.action, coalesce(h.shares, 0) AS held,
    row_number() OVER (PARTITION BY a.ensemble_id, a.candidate, a.step ORDER BY a.action DESC, a.tic) AS rk
  FROM switch_actions a LEFT JOIN switch_holdings h ON h.ensemble_id = a.ensemble_id AND h.step = a.step AND h.tic = a.tic
)
SELECT ensemble_id, candidate, step, tic,
  CASE WHEN rk = 1 AND action >= 0 THEN 1000000.0 ELSE -held / 100 END AS sparse
FROM j"""
