"""Default reporting period of the jobs.

Every job takes these as keyword arguments; the defaults describe the
example reporting run over the bundled history (events from January to the
first week of October 2024, reported on 18 September 2024).
"""

from __future__ import annotations

from datetime import date

# Reporting date: "last month" is August 2024, the six complete months are
# March to August, and the recent weeks start on Monday 22 July.
AS_OF = date(2024, 9, 18)

# The months the monthly history covers, first and last.
HISTORY_FIRST_MONTH = date(2024, 1, 1)
HISTORY_LAST_MONTH = date(2024, 9, 1)

# The whole span of the daily tables, end excluded.
DAILY_START = date(2024, 1, 1)
DAILY_END = date(2024, 10, 8)

# Lower bound of the Kafka sink/source report.
KAFKA_NAMES_SINCE = date(2020, 6, 1)
