"""Column expressions for 3D vector arithmetic in a rectangular periodic box."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trajmill.functions.numeric import sum_columns, clamp, is_finite
from trajmill.keys import BOX, XYZ

Vector = list[Column]


def vector(prefix: str = "") -> Vector:
    """Build a vector from the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    return [F.col(prefix + axis) for axis in XYZ]


def vector_from_struct(struct_col: Column, prefix: str = "") -> Vector:
    """Build a vector from the struct fields ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    return [struct_col[prefix + axis] for axis in XYZ]


def vector_to_columns(components: Vector, prefix: str = "") -> dict[str, Column]:
    """Convert a vector to a name-to-column mapping for ``withColumns``. Inverse of :func:`vector`."""
    return {prefix + axis: component for axis, component in zip(XYZ, components)}


def subtract(a: Vector, b: Vector) -> Vector:
    """Return the element-wise difference ``a - b``."""
    return [p - q for p, q in zip(a, b)]


def dot(a: Vector, b: Vector) -> Column:
    """Return the dot product."""
    return sum_columns(p * q for p, q in zip(a, b))


def cross(a: Vector, b: Vector) -> Vector:
    """Return the cross product."""
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def squared_norm(a: Vector) -> Column:
    """Return the squared Euclidean norm."""
    return dot(a, a)


def box_shift(offset: Vector) -> Vector:
    """Return the integer multiples of the box lengths to subtract from ``offset`` to get its minimum image."""
    return [
        F.col(box_length) * F.rint(component / F.col(box_length))
        for component, box_length in zip(offset, BOX)
    ]


def periodic_offset(origin: Vector, end: Vector) -> Vector:
    """Return the minimum-image displacement from ``origin`` to ``end``."""
    offset = subtract(end, origin)
    return subtract(offset, box_shift(offset))


def angle_between(a: Vector, b: Vector) -> Column:
    """Return the angle between two vectors in degrees, or null if either has zero length."""
    norm_product = F.sqrt(squared_norm(a) * squared_norm(b))
    cosine = clamp(F.try_divide(dot(a, b), norm_product), -1.0, 1.0)
    return F.when(norm_product > 0, F.degrees(F.acos(cosine)))


def dihedral_angle(bond1: Vector, bond2: Vector, bond3: Vector) -> Column:
    """Return the dihedral angle in radians, clockwise along ``bond2``, or null if adjacent bonds are parallel."""
    normal1 = cross(bond1, bond2)
    normal2 = cross(bond2, bond3)
    sine = F.sqrt(squared_norm(bond2)) * dot(bond1, normal2)
    cosine = dot(normal1, normal2)
    return F.when((cosine != 0) | (sine != 0), F.atan2(sine, cosine))


def has_valid_box() -> Column:
    """Check whether all three box lengths are finite and positive. Never null."""
    return is_finite(*BOX) & (F.least(*BOX) > 0)
