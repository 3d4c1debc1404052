-- The pipes of which both ends are known.
SELECT pipeoi, usfacilityid AS src, dsfacilityid AS dst, length_fl FROM drain_pipes WHERE usfacilityid <> '' AND dsfacilityid <> ''
