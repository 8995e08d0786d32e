-- Three-letter codes of the twenty standard amino acids.
SELECT unnest(string_split('ALA ARG ASN ASP CYS GLN GLU GLY HIS ILE LEU LYS MET PHE PRO SER THR TRP TYR VAL', ' '))
