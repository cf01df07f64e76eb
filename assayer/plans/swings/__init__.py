"""Jobs for the `swing_clips` table of golf swing video annotations."""
