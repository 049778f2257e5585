-- uses: footprint_sides
-- The non-vertical sides as lines over x0 to x1. Where top is 1, the shape lies below.
SELECT source_pos, least(xa, xb) AS x0, greatest(xa, xb) AS x1, if(xa < xb, ya, yb) AS y0,
       (yb - ya) / (xb - xa) AS slope, turn * sign(xb - xa) AS top
FROM footprint_sides
WHERE xa <> xb
