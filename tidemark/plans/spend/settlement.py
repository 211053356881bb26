"""Settlement dates based on the banking calendar."""

import numpy as np
import pyarrow as pa

CUTOFF_HOUR_UTC = 17


def settlement_date(times: pa.Array) -> pa.Array:
    """Return, for each timestamp in ``times``, the first weekday whose cutoff falls after it."""
    shifted = times.to_numpy(zero_copy_only=False) + np.timedelta64(
        24 - CUTOFF_HOUR_UTC, "h"
    )
    weekdays = np.busday_offset(shifted.astype("datetime64[D]"), 0, roll="forward")
    return pa.array(weekdays, pa.date32(), from_pandas=True)
