WITH charges AS (
    SELECT DISTINCT * FROM mulliken_charges WHERE isfinite(mulliken_charge)
), tensors AS (
    SELECT DISTINCT molecule_name, atom_index, (xx + yy + zz) / 3 AS shielding
    FROM magnetic_shielding_tensors
    WHERE isfinite(shielding)
), energies AS (
    SELECT DISTINCT * FROM potential_energy e WHERE isfinite(e.potential_energy)
)
SELECT id, c0.mulliken_charge AS charge_0, c1.mulliken_charge AS charge_1,
       t0.shielding AS shielding_0, t1.shielding AS shielding_1, e.potential_energy
FROM train_pairs p
LEFT JOIN charges c0 ON c0.molecule_name = p.molecule_name AND c0.atom_index = p.atom_index_0
LEFT JOIN charges c1 ON c1.molecule_name = p.molecule_name AND c1.atom_index = p.atom_index_1
LEFT JOIN tensors t0 ON t0.molecule_name = p.molecule_name AND t0.atom_index = p.atom_index_0
LEFT JOIN tensors t1 ON t1.molecule_name = p.molecule_name AND t1.atom_index = p.atom_index_1
LEFT JOIN energies e ON e.molecule_name = p.molecule_name
