-- Length of the vector (X, Y) of every point.
SELECT point_id, X, Y, sqrt(X * X + Y * Y) AS hypot FROM xy_points
