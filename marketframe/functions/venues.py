"""Per-venue constants of the breakout rules.

coin is a crypto exchange that trades round the clock; kr is the Korean stock
market and us the American one.
"""

from decimal import Decimal

# Time zone of each venue's wall clock (trading hours, phases).
CLOCK_ZONE = {"coin": "Asia/Seoul", "kr": "Asia/Seoul", "us": "America/New_York"}

# Time zone whose calendar date names a trade's session. A coin session runs
# from 09:00 to 08:59 Seoul time, which is exactly one UTC day.
SESSION_ZONE = {"coin": "UTC", "kr": "Asia/Seoul", "us": "America/New_York"}

# Trading and closing phases as half-open [start, end) ranges of local HHMM.
TRADING_HOURS = {"kr": (910, 1515), "us": (940, 1545)}
CLOSING_HOURS = {"kr": (1515, 1520), "us": (1545, 1550)}
# The coin session ends with a liquidation minute at 08:59 Seoul time.
COIN_CLOSING_HHMM = 859

# Breakout factor: target = open + K * previous range.
BREAKOUT_K = Decimal("0.5")
# Equity stop: sell when the price falls below this fraction of the average cost.
EQUITY_STOP_FRACTION = Decimal("0.985")
# Coin stop: lowest low over this many bars, today's counted by its open.
COIN_STOP_BARS = 30
# Coin trend gate averages and the equity live average length.
COIN_MA_SHORT = 5
COIN_MA_LONG = 10
LIVE_MA_BARS = 5
