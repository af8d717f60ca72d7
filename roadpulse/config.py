"""Fixed parameters of the traffic telemetry model.

Every threshold the jobs use lives here, so a deployment can see at a glance what
"congested", "critical" or "slow" means. Functions take these as keyword defaults;
callers override them per call rather than by editing this module.
"""

from __future__ import annotations

from decimal import Decimal

# Local zone of the road network: days, hours and report files are local.
ZONE = "Asia/Colombo"

# Congestion index: total / VEHICLE_CAPACITY x (1 - mean speed / SPEED_LIMIT_KMH).
VEHICLE_CAPACITY = 150
SPEED_LIMIT_KMH = 60
# A window is congested when its unrounded index is strictly above this value.
CONGESTED_ABOVE = Decimal("0.6")

# A reading is critical when its speed is strictly below this value (km/h).
CRITICAL_BELOW_KMH = Decimal("10")
# The live view marks a sensor slow when its speed is strictly below this value (km/h).
SLOW_BELOW_KMH = Decimal("15")
# Deployment ranking: deploy police when the rounded score is at least this value.
DEPLOY_AT_LEAST = Decimal("6.00")

# Streaming windows: tumbling event-time windows and the lateness they tolerate.
WINDOW_MINUTES = 5
WATERMARK_MINUTES = 10

# Raw readings older than this many days are purged from the reading log.
RETENTION_DAYS = 30

# Alert type written with every critical alert.
ALERT_TYPE = "SPEED_BELOW_10"
ACTION_DEPLOY = "DEPLOY POLICE"
ACTION_MONITOR = "MONITOR"

# Message topics.
RAW_TOPIC = "traffic-raw"
CRITICAL_TOPIC = "traffic-critical"

# Stored column limits: sensor ids are VARCHAR(50) and speeds NUMERIC(5,2).
MAX_SENSOR_ID_CHARS = 50
SPEED_TYPE = "decimal(5,2)"
INDEX_TYPE = "decimal(18,4)"

# Streaming triggers.
READING_TRIGGER = "10 seconds"
WINDOW_TRIGGER = "1 minute"

# Size of the alert feed.
RECENT_ALERTS = 10
