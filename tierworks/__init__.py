"""A medallion (bronze, silver, gold) lakehouse for device and subscription records, built on plain PySpark."""

from tierworks.layers.audit import Audit
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import DEVICE, SUBSCRIPTION
from tierworks.session import build_session

__all__ = ["DEVICE", "SUBSCRIPTION", "Audit", "Lakehouse", "build_session"]
