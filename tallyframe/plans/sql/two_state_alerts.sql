WITH t AS (SELECT DISTINCT txn_id, cust_id, txn_ts, state FROM txns)
SELECT a.txn_id, a.cust_id, a.txn_ts, a.state, b.txn_id AS other_txn_id, b.txn_ts AS other_txn_ts, b.state AS other_state
FROM t a JOIN t b ON a.cust_id = b.cust_id AND a.state <> b.state
  AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 1 HOUR AND a.txn_ts AND (b.txn_ts, b.txn_id) < (a.txn_ts, a.txn_id)
QUALIFY row_number() OVER (PARTITION BY a.txn_id ORDER BY b.txn_ts DESC, b.txn_id DESC) = 1
