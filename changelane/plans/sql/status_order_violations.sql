-- status_order_violations: reversed lifecycle stage pairs per interview (every ordered pair).
WITH p AS (SELECT * FROM {{milestone_pivot}} s)
SELECT id, 'REQUESTED' AS earlier_status, 'SCHEDULED' AS later_status, requested_at AS earlier_at, scheduled_at AS later_at FROM p WHERE requested_at > scheduled_at
UNION ALL
SELECT id, 'REQUESTED' AS earlier_status, 'IN_PROGRESS' AS later_status, requested_at AS earlier_at, started_at AS later_at FROM p WHERE requested_at > started_at
UNION ALL
SELECT id, 'REQUESTED' AS earlier_status, 'PENDING_FEEDBACK' AS later_status, requested_at AS earlier_at, feedback_provided_at AS later_at FROM p WHERE requested_at > feedback_provided_at
UNION ALL
SELECT id, 'REQUESTED' AS earlier_status, 'COMPLETED' AS later_status, requested_at AS earlier_at, finished_at AS later_at FROM p WHERE requested_at > finished_at
UNION ALL
SELECT id, 'SCHEDULED' AS earlier_status, 'IN_PROGRESS' AS later_status, scheduled_at AS earlier_at, started_at AS later_at FROM p WHERE scheduled_at > started_at
UNION ALL
SELECT id, 'SCHEDULED' AS earlier_status, 'PENDING_FEEDBACK' AS later_status, scheduled_at AS earlier_at, feedback_provided_at AS later_at FROM p WHERE scheduled_at > feedback_provided_at
UNION ALL
SELECT id, 'SCHEDULED' AS earlier_status, 'COMPLETED' AS later_status, scheduled_at AS earlier_at, finished_at AS later_at FROM p WHERE scheduled_at > finished_at
UNION ALL
SELECT id, 'IN_PROGRESS' AS earlier_status, 'PENDING_FEEDBACK' AS later_status, started_at AS earlier_at, feedback_provided_at AS later_at FROM p WHERE started_at > feedback_provided_at
UNION ALL
SELECT id, 'IN_PROGRESS' AS earlier_status, 'COMPLETED' AS later_status, started_at AS earlier_at, finished_at AS later_at FROM p WHERE started_at > finished_at
UNION ALL
SELECT id, 'PENDING_FEEDBACK' AS earlier_status, 'COMPLETED' AS later_status, feedback_provided_at AS earlier_at, finished_at AS later_at FROM p WHERE feedback_provided_at > finished_at
