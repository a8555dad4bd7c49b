"""Declared record types of the company, catalogue and rating inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
          "boolean": BooleanType()}


def record(spec: str) -> StructType:
    """A nullable record type from ``"name type, name type, ..."`` with simple type names."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

EMPLOYEE = record(
    "EmployeeID bigint, LastName string, FirstName string, Title string, BirthDate string, HireDate string, "
    "City string, State string, Zip string, Country string, ReportsTo bigint")

# The order header record as the text program declares it: every field is text.
ORDER_TEXT = record(
    "OrderID string, CustomerID string, EmployeeID string, OrderDate string, ShipCountry string")

ORDER = record(
    "OrderID bigint, CustomerID string, EmployeeID bigint, OrderDate string, ShipCountry string")

ORDER_LINE = record(
    "OrderID bigint, ProductID bigint, UnitPrice double, Qty int, Discount double")

CAR = record("year int, make string, model string, comment string, blank string")

CAR_MILEAGE = record(
    "mpg double, displacement double, hp int, torque int, CRatio double, RARatio double, CarbBarrells int, "
    "NoOfSpeed int, length double, width double, weight int, automatic int")

PASSENGER = record(
    "PassengerId bigint, Survived int, Pclass int, Name string, Gender string, Age double, SibSp int, Parch int, "
    "Ticket string, Fare double, Cabin string, Embarked string")

PASSENGER_ANALYSED = record(
    "Pclass int, Survived int, Gender string, Age double, SibSp int, Parch int, Fare double")

RATING = record("user int, product int, rating double, ts bigint")
