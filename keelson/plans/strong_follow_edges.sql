-- Edges whose weight exceeds 4.
SELECT src, dst, attr FROM follows WHERE attr > 4
