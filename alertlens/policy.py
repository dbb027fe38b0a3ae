"""Business constants of the alert scorecard.

These values define what the scorecard measures; they are parameters of the
operators and only act as defaults here.
"""

# Severity tiers, most severe first; the quality rules accept exactly these texts.
SEVERITY_TIERS = ("Critical", "High", "Medium", "Low")

# Minutes allowed for triage per severity tier.
SLA_TARGET_MINUTES = {"Critical": 30, "High": 120, "Medium": 480, "Low": 1440}

# Target used by the enrichment step for a severity outside the tiers.
SLA_DEFAULT_MINUTES = 1440

# Tiers counted as high severity in the risk views.
HIGH_SEVERITY_TIERS = ("Critical", "High")

# Business hours: first and last hour of day, both included (08:00-18:59).
BUSINESS_HOURS_FIRST = 8
BUSINESS_HOURS_LAST = 18

# Spike detector: rows in the trailing frame, rows needed before scoring, threshold.
ANOMALY_WINDOW_ROWS = 14
ANOMALY_MIN_ROWS = 5
ANOMALY_Z_THRESHOLD = 3.0

# Criticality tier of the critical-asset risk view.
CRITICAL_ASSET_TIER = "Tier 1 - Critical"

# A shift whose rounded breach rate is strictly above this is labelled 'warn'.
SHIFT_WARN_BREACH_PCT = 44.0

# Quality rule names, in the order they are reported.
RULE_MISSING_ALERT_ID = "missing_alert_id"
RULE_MISSING_TIMESTAMP = "missing_timestamp"
RULE_INVALID_SEVERITY = "invalid_severity"
RULE_INVALID_TRIAGE_MINUTES = "invalid_triage_minutes"
QUALITY_RULES = (
    RULE_MISSING_ALERT_ID,
    RULE_MISSING_TIMESTAMP,
    RULE_INVALID_SEVERITY,
    RULE_INVALID_TRIAGE_MINUTES,
)

# Accepted spellings of a false-positive flag, compared after trimming and lower-casing.
TRUE_TEXTS = ("true", "t", "yes", "y", "1")
FALSE_TEXTS = ("false", "f", "no", "n", "0")
